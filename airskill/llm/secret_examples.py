"""Keyword lists for the secret scanner, and synthetic training examples for the default model.

All keys and passwords are randomly generated; none are real credentials.
"""

import string
from random import Random

# Variable names that the examples use for secrets and for similar-looking non-secrets.
SECRET_NAMES = (
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "key",
    "apikey",
    "auth",
    "bearer",
    "credentials",
)
NON_SECRET_NAMES = (
    "commit",
    "sha",
    "checksum",
    "digest",
    "hash",
    "uuid",
    "etag",
    "integrity",
    "revision",
    "public",
)
# Path keywords that make a secret more or less likely.
SENSITIVE_PATH_WORDS = (
    "env",
    "config",
    "settings",
    "secrets",
    "credentials",
    "deploy",
    "prod",
)
NON_SENSITIVE_PATH_WORDS = (
    "test",
    "tests",
    "example",
    "examples",
    "sample",
    "docs",
    "readme",
    "lock",
    "fixtures",
)
# API key and token prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "eyJ",
)
# Words commonly found in identifiers and placeholders.
DICTIONARY = """
abstract access account action address admin api application auth base build cache change class client code
common component config connection content context controller create data default delete dummy element environ
error event example factory field file format get handler here index insert instance interface item key level
list load local main manager message method model module name node number object option password path
placeholder process property provider query read replace request resource response result sample secret server
service session set setting source state string system table test text time token type update user util value
version view with write your
""".split()

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_ASSIGNMENT_TEMPLATES = (
    '{} = "',
    "{}=",
    "{}: ",
    '"{}": "',
    "{} = '",
    "export {}=",
    "'{}' => '",
    "{}:    ",
    "<{}>",
    "--{} ",
)
_PASSWORD_NAMES = (
    "password",
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "passcode",
)
_LABEL_NAMES = (
    "date",
    "size",
    "label",
    "id",
    "user",
    "host",
    "model",
    "version",
    "order",
    "serial",
)
_SENTENCE_TEMPLATES = (
    "the {} is ",
    "my {} was ",
    "set the {} to ",
    "with {} ",
    "{} for it is ",
    'use the {} "',
)
_PASSWORD_COMMANDS = ("sshpass -p ", "redis-cli -a ", "login -p ", "IDENTIFIED BY '")
_NON_SECRET_COMMANDS = ("mkdir -p ", "git tag -a ", "cp -a ", "ORDER BY '")
_PRIVATE_KEY_TYPES = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)


def _random_string(rng: Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_word(rng: Random, n_syllables: int) -> str:
    return "".join(
        _random_string(rng, "bcdfghlmnprst", 1, 1, 2) + _random_string(rng, "aeiou", 1)
        for _ in range(n_syllables)
    )


def _random_opaque_token(rng: Random) -> str:
    """Generate a value that could be either a key or a checksum, depending on its context."""
    uuid = "-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12))
    hex_token = _random_string(rng, _HEX, 32, 40, 64)
    base64_token = _random_string(rng, _ALPHANUMERIC + "+/", 27, 39, 43) + "="
    return rng.choice(
        [
            hex_token,
            hex_token,
            hex_token.upper(),
            base64_token,
            uuid,
            _random_string(rng, _ALPHANUMERIC, 20, 32, 48),
        ]
    )


def _random_api_key(rng: Random) -> str:
    prefix = rng.choice(KEY_PREFIXES)
    if prefix.isupper():
        return prefix + _random_string(rng, string.ascii_uppercase + "234567", 16)
    return prefix + ".".join(
        _random_string(rng, _ALPHANUMERIC, 24, 36, 48)
        for _ in range(3 if prefix == "eyJ" else 1)
    )


def _random_private_key(rng: Random) -> str:
    key_type = rng.choice(_PRIVATE_KEY_TYPES)
    header = rng.choice([[], [], ["Proc-Type: 4,ENCRYPTED", ""]])
    body = [
        _random_string(rng, _ALPHANUMERIC + "+/", 64)
        for _ in range(rng.randrange(1, 4))
    ]
    return rng.choice(["\n", "\n", r"\n"]).join(
        [f"-----BEGIN {key_type}-----", *header, *body, f"-----END {key_type}-----"]
    )


def _random_password(rng: Random) -> str:
    memorable = (
        _random_word(rng, 3).capitalize()
        + _random_string(rng, string.digits, 2, 4)
        + rng.choice(["", "!", "#"])
    )
    return rng.choice([memorable, _random_string(rng, _ALPHANUMERIC, 10, 12, 16)])


def _random_placeholder(rng: Random) -> str:
    name = "_".join(rng.sample(DICTIONARY, 2))
    variants = (
        f"your_{name}_here",
        f"${{{name.upper()}}}",
        f"<{name}>",
        name.upper(),
        f"get_{name}()",
        f"config.{name}",
    )
    return rng.choice(
        [*variants, "changeme", rng.choice("x*0X") * rng.randrange(8, 41)]
    )


def _random_identifier(rng: Random) -> str:
    parts = rng.sample(DICTIONARY, rng.randrange(2, 7))
    long_word = _random_word(rng, rng.randrange(4, 16))
    compound_names = rng.choice("_-/.").join(parts), "".join(map(str.capitalize, parts))
    return rng.choice(
        [*compound_names, long_word, long_word.capitalize(), long_word.upper()]
    )


def _random_assignment_prefix(rng: Random, names: tuple[str, ...] | list[str]) -> str:
    name = rng.choice(["", "", f"{_random_word(rng, 2)}_"]) + rng.choice(names)
    return rng.choice([*_ASSIGNMENT_TEMPLATES, "{} "]).format(
        rng.choice([name, name, name.upper()])
    )


def _generate_case(rng: Random) -> tuple[str, str, str, bool]:
    """Sample a ``(prefix, value, suffix, is_secret)`` tuple from a weighted list of cases."""
    prose = f"{_random_word(rng, 2)} "
    url_prefix = f"postgres://{_random_word(rng, 2)}:"
    date_or_number = rng.choice(
        [
            f"2024-0{rng.randrange(1, 10)}-12",
            _random_string(rng, string.digits, 8, 13, 24),
        ]
    )
    template = rng.choice(_SENTENCE_TEMPLATES)
    subject = rng.choice([_random_word(rng, 2), rng.choice(_LABEL_NAMES)])
    cases = [
        (
            5,
            _random_assignment_prefix(rng, SECRET_NAMES),
            _random_opaque_token(rng),
            "",
            True,
        ),
        (
            3,
            _random_assignment_prefix(rng, _PASSWORD_NAMES + SECRET_NAMES[:2]),
            _random_password(rng),
            "",
            True,
        ),
        (
            2,
            template.format(rng.choice(_PASSWORD_NAMES)),
            _random_password(rng),
            "",
            True,
        ),
        (
            1,
            template.format(rng.choice(SECRET_NAMES)),
            _random_opaque_token(rng),
            "",
            True,
        ),
        (2, rng.choice(_PASSWORD_COMMANDS), _random_password(rng), "", True),
        (
            3,
            rng.choice([prose, _random_assignment_prefix(rng, DICTIONARY)]),
            _random_api_key(rng),
            "",
            True,
        ),
        (1, url_prefix, _random_password(rng), "@db.example.org/main", True),
        (1, "\n", _random_private_key(rng), "", True),
        (
            4,
            _random_assignment_prefix(rng, SECRET_NAMES),
            rng.choice([_random_placeholder(rng), _random_identifier(rng)]),
            "",
            False,
        ),
        (1, url_prefix, _random_placeholder(rng), "@localhost/main", False),
        (
            4,
            rng.choice([prose, _random_assignment_prefix(rng, NON_SECRET_NAMES)]),
            _random_opaque_token(rng),
            "",
            False,
        ),
        (
            4,
            rng.choice([prose, _random_assignment_prefix(rng, DICTIONARY)]),
            _random_identifier(rng),
            "",
            False,
        ),
        (
            2,
            _random_assignment_prefix(rng, _LABEL_NAMES),
            rng.choice(
                [date_or_number, _random_password(rng), _random_opaque_token(rng)]
            ),
            "",
            False,
        ),
        (
            3,
            template.format(subject),
            rng.choice([_random_password(rng), _random_opaque_token(rng)]),
            "",
            False,
        ),
        (
            3,
            rng.choice([prose, rng.choice(_NON_SECRET_COMMANDS)]),
            _random_password(rng),
            "",
            False,
        ),
    ]
    return rng.choices(cases, [weight for weight, *_ in cases])[0][1:]


def _generate_example(rng: Random) -> dict:
    prefix, value, suffix, is_secret = _generate_case(rng)
    other_field = rng.choice(
        ["", "", f"{rng.choice(_LABEL_NAMES)}{rng.choice(' =')}{_random_word(rng, 2)} "]
    )
    before = _random_word(rng, 3) + rng.choice(" \n") + other_field + prefix
    closing = {'"': '"', "'": "'", ">": f"</{prefix[1:]}"}.get(prefix[-1], suffix)
    after = closing + rng.choice(" \n") + _random_word(rng, 3)
    folders = rng.choices(
        [SENSITIVE_PATH_WORDS, NON_SENSITIVE_PATH_WORDS, ["src"]],
        [3, 1, 4] if is_secret else [1, 3, 4],
    )
    findings = (
        [{"start": len(before), "end": len(before) + len(value)}] if is_secret else []
    )
    path = f"{rng.choice(folders[0])}/{_random_word(rng, 2)}"
    return {"path": path, "text": before + value + after, "findings": findings}


def generate_synthetic_examples(count: int = 4000, seed: int = 0) -> list[dict]:
    """Generate file snippets with a ``path``, a ``text`` and the spans of their secrets as ``findings``."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]

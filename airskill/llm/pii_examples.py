"""Synthetic sentences containing PII and similar-looking non-PII values, used to train the default model.

All names and numbers are randomly generated; none come from real people.
"""

import string
from random import Random

# Context keywords for each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": (
        "ip",
        "address",
        "host",
        "client",
        "server",
        "login",
        "adresse",
        "dirección",
    ),
    "card": (
        "card",
        "credit",
        "debit",
        "visa",
        "payment",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
# Context keywords for numbers that resemble PII but are not.
NEGATIVE_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "version",
    "build",
    "release",
    "section",
    "published",
    "updated",
    "total",
    "timestamp",
    "bestellung",
    "rechnung",
    "commande",
    "facture",
    "pedido",
)

_FILLER_WORDS = "the a my our her his new old please see and for with was is here under of to on".split()
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "n": "2345678",
    "x": string.ascii_lowercase,
    "h": "0123456789abcdef",
}

# Templates, using the placeholders above, for values that are PII without a cue, only after a cue, or never.
_PII_TEMPLATES = {
    "email": (
        "xxxxx.xxxx@xxxxxx.org",
        "xxxx [at] xxxxx [dot] com",
        "xxxxxx(at)xxxx.de",
        "xxxxx at xxxxxx dot org",
    ),
    "ip": (
        "1##.n#.#.1##",
        "n#.1##.n#.#",
        "2001:hhh:hhhh:hhhh:hh:hhhh:hhh:hhhh",
        "2a0h:hhhh::hhh:h",
    ),
    "phone": (
        "+1 (n##) n##-####",
        "+4# n# #######",
        "+3# n########",
        "(n##) n##-####",
        "n##-n##-####",
        "n##.n##.####",
    ),
    "ssn": ("n1#-n#-n###",),
}
_CUE_DEPENDENT_PII_TEMPLATES = {
    "card": (
        "n### #### #### ####",
        "n###############",
        "n###-####-####-####",
        "4############",
    ),
    "phone": ("0n# ### ####", "n#########", "0n##/#######", "+3## n#####"),
    "ssn": ("n1# n# n###",),
    "iban": ("DE## #### #### #### #### ##",),
    "birth_date": ("19##-0n-1#", "1#.0n.19##", "n/2n/200#"),
}
_NON_PII_TEMPLATES = (
    "n##.n##.9##.9##",
    "#.#.n###.###",
    "978-#-###-#####-#",
    "1#:n#:3#",
    "n# ### ###",
    "16###########",
    "$n#######",
    "n.############",
    "xx-n##-###-####-##",
    "n### #### #### #### #### ####",
    "hhhhhhhhan#########bhhhhhhhhhhhh",
    "an#############chhhhhhh",
    "+n.######",
    "AB## CDEF GHIJ",
    "000-##-####",
    "n#######",
)


def _fill_template(template: str, random: Random) -> str:
    return "".join(
        (
            random.choice(_PLACEHOLDER_ALPHABETS[char])
            if char in _PLACEHOLDER_ALPHABETS
            else char
        )
        for char in template
    )


def _format_in_groups(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))


def _generate_card_number(random: Random) -> str:
    digits = _fill_template("n" + "#" * random.choice([13, 14, 14, 14]), random)
    luhn_sum = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return _format_in_groups(f"{digits}{-luhn_sum % 10}", random.choice(["", " ", "-"]))


def _generate_iban(random: Random) -> str:
    country, length = random.choice([("DE", 18), ("EE", 16), ("FR", 23), ("ES", 20)])
    digits = _fill_template("#" * length, random)
    check_digits = (
        98
        - int("".join(str(int(character, 36)) for character in f"{digits}{country}00"))
        % 97
    )
    return _format_in_groups(
        f"{country}{check_digits:02}{digits}", random.choice(["", " "])
    )


def _generate_example(random: Random) -> dict:
    case = random.random()
    cues = random.choice([_FILLER_WORDS, _FILLER_WORDS, NEGATIVE_CUES])
    if case < 0.1:
        kind, generate_value = random.choice(
            [("card", _generate_card_number), ("iban", _generate_iban)]
        )
        value = generate_value(random)
        is_pii = True
        cues = random.choice([CUES[kind], _FILLER_WORDS])
    elif case < 0.4:
        kind = random.choice([*_PII_TEMPLATES, "phone"])
        value = _fill_template(random.choice(_PII_TEMPLATES[kind]), random)
        cues = random.choice([CUES[kind], cues])
        is_pii = (
            kind in ("email", "ip")
            or value.startswith("+")
            or cues is not NEGATIVE_CUES
        )
    elif case < 0.8:
        kind = random.choice(list(_CUE_DEPENDENT_PII_TEMPLATES))
        is_pii = random.random() < 0.4
        value = _fill_template(
            random.choice(_CUE_DEPENDENT_PII_TEMPLATES[kind]), random
        )
        cues = CUES[kind] if is_pii else cues
    else:
        value = _fill_template(random.choice(_NON_PII_TEMPLATES), random)
        is_pii = False
    prefix_words = [
        *random.sample(_FILLER_WORDS, 3),
        random.choice(cues),
        *random.sample(_FILLER_WORDS, random.randrange(3)),
    ]
    prefix = " ".join(prefix_words).capitalize() + random.choice([" ", " ", ": ", ", "])
    suffix = random.choice([" ", ". ", ", ", "\n"]) + " ".join(
        random.sample(_FILLER_WORDS, 3)
    )
    findings = (
        [{"start": len(prefix), "end": len(prefix) + len(value)}] if is_pii else []
    )
    return {"text": prefix + value + suffix, "findings": findings}


def generate_synthetic_examples(count: int = 3000, seed: int = 0) -> list[dict]:
    """Generate labelled examples, each with a sentence in ``text`` and its PII spans in ``findings``."""
    random = Random(seed)
    return [_generate_example(random) for _ in range(count)]

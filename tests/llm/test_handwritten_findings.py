"""Test recall and precision of the default secret and PII models on handwritten lines.

None of the lines come from the models' example generators. All keys, names and numbers are fake.
Values that should be redacted are enclosed in «».
"""

import re

import pytest

from airskill.llm.pii import redact_pii, train_default_pii_model
from airskill.llm.secrets import scan_secrets, train_default_secret_model
from tests.llm.corpora import documents, values_by_doc_id

CODE = [
    "curl -H 'Authorization: Bearer «9fK2xQ7mPz41LbT8wYc3Ne6RdH0sVu5A»' https://api.example.org/v1/items",
    "aws_secret_access_key = «q7Zp2Lk9/Xr4Tb1Vn8Hs3Jd6Wm0Yc5Ge+Uf2Ai7O»",
    "DATABASE_URL=mysql://shop:«v8Rk3pLq9Zt»@db.example.org:3306/orders",
    '{"client_id": "dashboard", "client_secret": "«b41f9c07e2d84a6f93c5718ad0e6b2f4»"}',
    "spring.datasource.password=«Kx7vQ2mNp9Ld»",
    "docker login --username deploy --password «h3Wq9Zr2Lx8T» registry.example.org",
    "<apiKey>«5c1e8a7742f94b0d8e36a9c2d71f04be»</apiKey>",
    "define('AUTH_KEY', '«Zt8Qw2Lr6Xp1Vn9Kc4Hb7Md3Js5Gf0Ay»');",
    "  smtp_passwd: «Nord1cWind2019!»",
    "I pasted «ghp_4Tz9Lq2Xw7Vb1Nr6Kc3Hm8Js5Df0Gy2Ap9Ue» into the chat by mistake",
    "conn = connect(host='db', user='etl', password='«r5Ty8Uq2Wz6X»')",
    "X-Api-Key: «7d2c9e41-5b08-4f6a-a3d7-1c94e08b52f6»",
    "https://hooks.example.org/run?token=«e83b07c1f95d42a6b1c8d4f7a2093e5b»&job=nightly",
    "the admin password is «Sommerregen2021» until Monday",
    "redis-cli -a «p9Xk2Lm7Qv4R» ping",
    "Merge commit 3f9c2a71b8e04d5c96a1f7e2b40d83c5a6e91f07 into main",
    "sha256: 9b74c9897bac770ffc029102a200c5de8f1a3e7d64b0c25f7e9a1d3c58b6f402",
    "password = os.environ['DB_PASSWORD']",
    "token_type: refresh_token",
    "request id 1b9d6bcd-bbfd-4b2d-9b5d-ab8dfbbd4bed failed after 30 s",
    "import org.example.security.authentication.UsernamePasswordToken;",
    "<title>Documentation</title>",
    "pip install --index-url https://packages.example.org/simple requests",
    "secret_name: payment-service-config",
    "api_key: <your-api-key>",
]
EXTRA_CODE_SAMPLES = [
    "CREATE USER report WITH PASSWORD '«m4Jv8Qs2Ld7k»';",
    "Your temporary passcode is «Birch7742lane».",
    "PGPASSWORD=«t9Hc3Vn6Qa1z» psql -h warehouse",
    'client.setAccessToken("«c07e5b93a1d84f26b8e4d2a79c31f605»");',
    "machine ftp.example.org login anna password «Gq5zR8wN2xTe»",
    "  - SESSION_SECRET=«Yb3Kd8Wq1Zr6Nv4Tx9Lm2Hs7Pc5Fj0Ga»",
    "wifi password: «Kastanie88Weg»",
    "//registry.example.org/:_authToken=«2f6a9c14-7e3b-4d58-b1a0-8c5e7d93f462»",
    "I reset her password to «Lumi2024sadu!» this morning",
    "amqp://worker:«Zp6Tn1Bq8Ks3»@queue.example.org:5672/jobs",
    "Authorization: Basic «bWFkZTp1cC1mb3ItdGhlLXRlc3Q5OQ==»",
    "$db_pass = '«e7Wm2Xc9Rk4b»';",
    "keytool -list -storepass «Vh8q2Ld5Nz7c» -keystore app.jks",
    "signing_key: «8d1f4b7a02c95e36d7a8b0f1c4e69523»",
    "mongosh -u admin -p «Ux4Ge9Tb2Mw7» inventory",
    "image: registry.example.org/app@sha256:4c8e1d7b95a2f0634be7c19d82a5f3e06b4d7a91c2e8f5037a6b1d94c0e2f857",
    "The laptop is a ThinkBook14G2 with 16 GB.",
    "git checkout -b release2025q1",
    "password_min_length: 12",
    "trace_id=7a3e91c5d2b84f60a1c7e5d93b2f8046 status=200",
    "Booking reference is K7QZ42MB, seat 14C.",
    "the password is incorrect, please try again",
    "key = settings.get_signing_key()",
    "Content-Type: application/x-www-form-urlencoded",
    'ETag: "5e2b8c41f7a93d06b2c4e81a7f59d3c0"',
]
PROSE_SAMPLES = [
    "You can reach Maria at «maria.tamm@example.org» or on «+372 5555 0142».",
    "Tel. «(212) 555-0187», fax «(212) 555-0188»",
    "Ring me back on «646-555-0121» when you land.",
    "mobile: «0171 5550199»",
    "Failed login from «203.0.113.74» and «2001:db8:85a3::8a2e:370:7334»",
    "Card on file: «5555 5555 5555 4444», expires soon",
    "Applicant's social security number: «123-45-6789»",
    "Bitte überweisen Sie auf «DE89370400440532013000».",
    "Date of birth: «07/14/1988»",
    "mail me: «j.smith (at) example (dot) com»",
    "Phone «312 555 0144», «312 555 0145» or «312 555 0146»",
    "His number is «3125550177», if you need it.",
    "Invoice 2024031800417 is due on 2024-04-17.",
    "The build 20250114093 took 1 204 seconds.",
    "ISBN 978-3-16-148410-0, second printing",
    "The town had 1 250 000 visitors in 2019.",
    "Meeting moved to 14.03.2025 at 10:30:00.",
    "Tracking number 9400 1000 0000 0000 0000 01",
    "Upgrade to version 10.2.4.1 first.",
    "The constant is 6.02214076 times ten to the 23rd.",
]
SCANNERS = {
    "secrets": lambda docs: scan_secrets(
        docs, train_default_secret_model(docs.sparkSession)
    ),
    "pii_spans": lambda docs: redact_pii(
        docs, train_default_pii_model(docs.sparkSession)
    ),
}


def parse_marked_spans(line: str) -> list[range]:
    return [
        range(match.start() - 2 * i, match.end() - 2 * i - 2)
        for i, match in enumerate(re.finditer("«[^»]*»", line))
    ]


@pytest.mark.parametrize(
    ("column", "lines"),
    [("secrets", CODE), ("secrets", EXTRA_CODE_SAMPLES), ("pii_spans", PROSE_SAMPLES)],
)
def test_default_models_meet_recall_and_precision_thresholds(
    spark, column, lines, record_property
):
    predictions = values_by_doc_id(
        SCANNERS[column](
            documents(spark, [re.sub("[«»]", "", line) for line in lines])
        ),
        column,
    )
    recall_hits, precision_hits = [], []
    for expected_spans, predicted_spans in zip(
        map(parse_marked_spans, lines), predictions
    ):
        recall_hits += [
            all(
                any(span.start <= pos < span.end for span in predicted_spans)
                for pos in expected
            )
            for expected in expected_spans
        ]
        precision_hits += [
            any(
                span.start < expected.stop and expected.start < span.end
                for expected in expected_spans
            )
            for span in predicted_spans
        ]
    record_property(
        "counts",
        f"recall {sum(recall_hits)}/{len(recall_hits)}, precision {sum(precision_hits)}/{len(precision_hits)}",
    )
    assert sum(recall_hits) >= 0.8 * len(recall_hits) and sum(
        precision_hits
    ) >= 0.8 * len(precision_hits)

import hashlib
import random
import re
import string

from tests.llm.invented import documents, random_text
from wreckoner.llm.secret_scan import find_secrets

PATTERNS = (
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)

# All credentials in this file are fake test data.
FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "MADEUP0123456789",
        "0123456789ab",
        "deadbeefcafe",
        "xyz",
        "é",
        "😀",
        "\0",
    ),
)


def reference_pattern_spans(text):
    spans = [
        (match.start(), pattern_idx, kind, match.end())
        for pattern_idx, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_detects_random_keys_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"").hexdigest().upper(),
        "sha384-" + keys[0] + keys[1],
        "AbstractSingletonProxyFactoryBean2",
        "xmlHTTPRequestHandlerV2 MAX_RETRY_COUNT_PER_EXECUTOR usr/lib/x86_64-linux-gnu/libzstd",
        "4012-8888-8888-1881-4012-8888",
        random_text(rng, 500),
    ]
    texts = [f"😀 {key} here" for key in keys] + non_secrets
    findings = dict(
        find_secrets(documents(spark, enumerate(texts))).drop("text").collect()
    )
    assert sum(findings[n] == [("random", 2, 34)] for n in range(len(keys))) >= 198
    assert [findings[n] for n in range(len(keys), len(texts))] == [[]] * len(
        non_secrets
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "token=madeup", 7, "x")], "secrets int, `a.b` string")
    assert find_secrets(docs).collect() == [
        (1, "token=madeup", [("assign", 6, 12)], "x")
    ]
    assert find_secrets(documents(spark, [])).isEmpty()

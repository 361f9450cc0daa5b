"""Detect credentials in text using regex patterns and a characters-per-token heuristic.

A BPE vocabulary has long tokens for frequent substrings, so natural language averages three or four
characters per token. Random strings average fewer than two, which reveals keys of unknown format.
"""

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wreckoner.llm.batches import iter_text_slices
from wreckoner.llm.vocabularies import broadcast_vocabulary
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_SECRET_NAME_PATTERN = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN = (
    _SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = r"(AKIA[A-Z0-9]{16,})"
_HEX_PATTERN = r"([0-9a-f]{24,})"
_MIN_VALUE_LENGTH = 6
_KEY_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"

# Strings that look random but are not secrets: numbers, UUIDs, and digests from MD5 to SHA-512.
_KNOWN_DIGEST_PATTERN = re.compile(
    r"[0-9+/_-]+"
    r"|(.*[/_-])?[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(/.*)?"
    r"|(.*/|0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|([0-9a-f]{32}){2,4})(/.*)?"
    r"|(md5|sha1|sha224|sha256|sha384|sha512)-.*",
    re.IGNORECASE,
)
# One segment of an identifier or path: a word or a camel-case name, a short number, or both.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"([A-Z]*|[a-z]*([A-Z]{1,5}[a-z]{2,})*[A-Z]{0,5})[0-9]{0,8}"
)

# Pre-tokenization pattern applied before BPE merges. It must match what the rank files expect.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary: str = "byte_bpe_50k.tiktoken",
    min_length: int = 20,
    chars_per_token: float = 2.0,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the spans (kind, start, end) of likely credentials in ``text``.

    The kinds are ``assign`` (a value of six or more characters assigned to a name such as
    password), ``access`` (an access key ID), ``hex`` (24 or more lowercase hex digits) and
    ``random``: any other run of at least ``min_length`` key characters that is not a known digest
    or identifier and has fewer than ``chars_per_token`` characters per token of ``vocabulary``.
    With ``whole_assignments``, an ``assign`` span starts at the name instead of the value.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by kind in
    the order above. Null and empty texts have no spans. Texts are never truncated, and every row
    is scanned independently, including duplicates. No shuffle is required.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(
            vocabulary_bc.value, min_length, chars_per_token, whole_assignments
        )
        for batch in batches:
            yield from map(scanner.scan, iter_text_slices(batch))

    return docs.withColumn("secrets", scan_batches("text"))


class _SecretScanner:
    def __init__(
        self,
        rank_file: bytes,
        min_length: int,
        chars_per_token: float,
        whole_assignments: bool,
    ):
        entries = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._chars_per_token = chars_per_token
        self._reported_group = 0 if whole_assignments else 1
        patterns = (
            _ASSIGNMENT_PATTERN,
            _ACCESS_KEY_PATTERN,
            _HEX_PATTERN,
            f"({_KEY_CHAR_PATTERN}{{{min_length},}}=?=?)",
        )
        self._patterns = {
            kind: re.compile(pattern, re.ASCII)
            for kind, pattern in zip(
                (*PATTERN_KINDS, RANDOM_KIND), patterns, strict=True
            )
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text, prefiltering rows with Arrow's fast regex matcher."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.pattern)
            )
            for row in matching_rows.to_pylist():
                spans_by_row[row] += self._spans(
                    kind, texts[row].as_py(), spans_by_row[row]
                )
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _SPANS_TYPE,
        )

    def _spans(self, kind: str, text: str, existing_spans: list[Span]) -> list[Span]:
        matches = self._patterns[kind].finditer(text)
        if kind != RANDOM_KIND:
            valid_matches = (
                match for match in matches if len(match[1]) >= _MIN_VALUE_LENGTH
            )
            return [
                (kind, *match.span(self._reported_group)) for match in valid_matches
            ]
        candidate_spans = [match.span(1) for match in matches]
        reported_mask = bytearray(len(text))
        for _, start, end in existing_spans:
            reported_mask[start:end] = b"\1" * (end - start)
        return [
            (kind, start, end)
            for start, end in candidate_spans
            if 0 in reported_mask[start:end]
            and self._is_random(text[start:end].rstrip("="))
        ]

    def _is_random(self, candidate: str) -> bool:
        if _KNOWN_DIGEST_PATTERN.fullmatch(candidate) or all(
            map(_IDENTIFIER_PART_PATTERN.fullmatch, re.split("[+/_-]", candidate))
        ):
            return False
        # BPE merging is quadratic in the input length, so tokenize long candidates in chunks.
        chunks = (
            candidate[start : start + 1024] for start in range(0, len(candidate), 1024)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) < self._chars_per_token * n_tokens

"""Secret scan: credential patterns plus dictionary-primed compression novelty.

Three fixed patterns find assigned credentials, access key ids and long hex runs. For
every other key-like string in a sensitive context, a zstandard compressor primed with
common identifiers and code words measures how many bytes the string adds to its own
surroundings. Words and identifiers add little; random key material does not compress.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns

KINDS = ["assign", "access", "hex", "novel"]
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
SENSITIVE = re.compile(r"(?ai:key|secret|token|passw|pwd|auth|bearer|credential|private|session|cookie|signature|salt|cert)")
LOOK_BACK = 48
#: Between lines of one key: line breaks, real or escaped, with quotes and indentation.
BETWEEN = r"""(?:\\[rn]|\+\s|[\s"',;#*>|]){0,48}"""
#: What carries a sensitive context on to the next candidate: a line break, or the dot in a signed token.
BREAK = re.compile(rf"\.|{BETWEEN}(?:[\r\n]|\\[rn]?){BETWEEN}")
#: The last line of a key block, if too short to be a candidate.
LAST_LINE = re.compile(rf"{BETWEEN}([A-Za-z0-9+/=]{{1,{SHORTEST - 1}}}){BETWEEN}-----END")
#: A name joined from several words, and its parts.
JOINED = re.compile(r"[a-z][A-Z]|[_/-]")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: Mean length from which parts count as words. Those of random strings are about half as long.
WORD = 4
AROUND = 256
#: Marginal compressed bytes per character from which a string counts as random.
NOVELTY = 0.6

#: Identifiers and code words that prime the compressor, most common last.
DICTIONARY = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 xxxxxxxx XXXXXXXX 12345678
application/json text/html charset=utf-8 Content-Type User-Agent localhost example.com http://www. https://
import export return function class public static void string boolean integer double float default option
getElementById addEventListener constructor prototype toString parseInt undefined null true false
database connection username hostname timestamp created_at updated_at description identifier
configuration environment variable parameter argument response request service client server
Authorization Bearer authentication authorization certificate signature session_id cookie credential
private_key public_key access_key secret_key client_secret api_key api_token refresh_token access_token
password passwd secret token your_password_here your-api-key-here changeme placeholder example
""".encode()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind position, end) of the three fixed patterns, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def key_like(value: str) -> bool:
    """Mixed letters and digits, or mixed case beyond a leading capital, and not a name made of words."""
    letters = value.strip("=_-+/")
    mixed = any(c.isdigit() for c in letters) and any(c.isalpha() for c in letters) or letters[1:] not in (letters[1:].lower(), letters[1:].upper())
    return mixed and not (JOINED.search(letters) and joined_words(letters))


def joined_words(value: str) -> bool:
    parts = PART.findall(value)
    return sum(map(len, parts)) >= WORD * len(parts)


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Sorted spans as (start, end), with overlapping ones made one."""
    out: list[tuple[int, int]] = []
    for start, _, end in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class Novelty:
    """Marginal compressed size of a string, given its surroundings and the dictionary."""

    def __init__(self) -> None:
        primer = zstandard.ZstdCompressionDict(DICTIONARY, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        reach = AROUND + end - start
        ahead, behind = text[max(0, start - reach) : start], text[end : end + reach]
        # A repeated key is as random as a single one: blank its copies, also those cut by the edge.
        for part in {text[start:end], *text[start:end].split("=")}:
            if len(part) >= SHORTEST:
                ahead, behind = (side.replace(part, " " * len(part)) for side in (ahead, behind))
        around = ahead[-AROUND:] + behind[:AROUND]
        before = len(self.compressor.compress(around.encode()))
        after = len(self.compressor.compress((around + text[start:end]).encode()))
        return (after - before) / (end - start)


def secret_spans(text: str, novelty: Novelty) -> list[tuple[int, int, int]]:
    """All spans of one text: the fixed patterns, and incompressible strings they missed.

    A key-like string on the line after another one, or behind a dot, shares its sensitive
    context, so that all lines of a long key and all parts of a signed token are measured.
    """
    spans = base_spans(text)
    covered, at = [*merged(spans), (len(text), len(text))], 0
    last = None
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not key_like(m[0]):
            continue
        follows = last is not None and start - last <= LOOK_BACK and BREAK.fullmatch(text, last, start)
        if not follows and not SENSITIVE.search(text, max(0, start - LOOK_BACK), start):
            continue
        last = end
        while covered[at][1] <= start:
            at += 1
        if covered[at][0] >= end and novelty(text, start, end) >= NOVELTY:
            spans.append((start, 3, end))
        if rest := LAST_LINE.match(text, end):
            spans.append((rest.start(1), 3, rest.end(1)))
    return sorted(spans)


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """documents with ``secrets``: an array of (kind, start, end), by start, then kind.

    Offsets are code points, end exclusive. A null or empty text has no secrets; repeated
    rows are scanned alike; a column already named ``secrets`` is replaced.
    """

    def start():
        novelty = Novelty()

        def work(texts: list) -> list[list]:
            return [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t or "", novelty)] for t in texts]]

        return work

    return add_columns(documents, text, T.StructType([T.StructField("secrets", T.ArrayType(SPAN))]), start)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """documents with every secret replaced by ``mark``; overlapping spans become one mark.

    Null texts stay null, and texts without secrets stay as they are.
    """
    kind = documents.schema[text]

    def start():
        novelty = Novelty()

        def redact(value: str | None) -> str | None:
            if not value:
                return value
            out, at = [], 0
            for s, _, e in secret_spans(value, novelty):
                if s >= at:
                    out += [value[at:s], mark]
                at = max(at, e)
            return "".join(out) + value[at:]

        return lambda texts: [[redact(t) for t in texts]]

    return add_columns(documents, text, T.StructType([kind]), start).select(documents.columns)


def spans_text(spans) -> F.Column:
    """An array of spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each fixed kind, a digest of those, and all spans."""
    found = find_secrets(documents.select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(spans_text(fixed), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"),
    )

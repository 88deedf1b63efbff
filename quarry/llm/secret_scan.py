"""Find credentials in texts: known forms, and strings too random to be ordinary writing.

Three forms are always reported: ``assign`` (a password, secret, token or key given a value of
six characters or more), ``access`` (cloud access key ids) and ``hex`` (24 or more lower-case
hexadecimal digits). Other long strings go through a battery of tests. Each test asks how
likely ordinary writing of that length would look this random: by how evenly the characters
use the alphabet of the encoding they seem to be in (chi-squared), by how often words, capitals
and numbers take turns beyond what is usual in that alphabet (runs), and by how little a character tells about the next
(serial correlation). The three answers are combined, and the strings of a text that stay below
the false-discovery rate are reported as ``random``; long strings, for which the tests can tell
more, get a larger share of that rate.

A null or empty text has no findings. Offsets count characters; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm.arrow_text import strings, text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Alphabets of common encodings; the narrowest that holds a string is taken. For each: its size,
#: the share of equal pairs among characters that ordinary writing of that alphabet shows, and
#: how often such writing starts a new part, going from one character to the next.
ENCODINGS = (
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16, 0.12, 0.12),
    ("letters", re.compile(r"[a-z]+"), 26, 0.066, 0.05),
    ("base32", re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 32, 0.066, 0.05),
    ("base36", re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36, 0.066, 0.05),
    ("base62", re.compile(r"[A-Za-z0-9]+"), 62, 0.06, 0.14),
    ("base64", re.compile(r"[A-Za-z0-9+/_-]+"), 64, 0.06, 0.08),
)
#: Parts of ordinary names: words, capitalised or not, abbreviations and numbers.
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
MARKS = re.compile(r"[+/_-]+")
#: At this rate over nine in ten random keys of 32 characters are found in each encoding that mixes
#: letters and digits, and long names and paths in program texts are seldom taken for keys. Random
#: small letters alone are too close to writing: most such strings are missed.
FALSE_DISCOVERY_RATE = 0.01


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def _below(z: float) -> float:
    return max(0.5 * math.erfc(-z / math.sqrt(2)), 1e-300)


def _reach(share: float, rate: float, n: int) -> float:
    """Bound on how likely ``n`` trials that succeed at ``rate`` reach a ``share`` above it."""
    if share <= rate:
        return 1.0
    other = 0.0 if share >= 1 else (1 - share) * math.log((1 - share) / (1 - rate))
    return max(math.exp(-n * (share * math.log(share / rate) + other)), 1e-300)


def writing_p_value(text: str) -> float:
    """How likely ordinary writing looks at least as random as ``text``; 1 for numbers and for
    strings in no known encoding."""
    text = text.rstrip("=")
    if re.fullmatch(r"[0-9/_+-]*", text):
        return 1.0
    size, pairs, rate = next((e[2:] for e in ENCODINGS if e[1].fullmatch(text)), (0, 0, 0))
    n = len(text)
    if not size or n < 2:
        return 1.0
    codes = np.frombuffer(text.encode(), np.uint8).astype(float)
    counts = np.unique(codes, return_counts=True)[1]
    # Chi-squared against an even alphabet. Writing is uneven, so its statistic follows the
    # non-central distribution, here by a scaled central one and the cube-root rule.
    statistic = size / n * float((counts ** 2).sum()) - n
    freedom, excess = size - 1, (n - 1) * (size * pairs - 1)
    scale = (freedom + 2 * excess) / (freedom + excess)
    near = (freedom + excess) / scale
    even = _below(((max(statistic, 0) / scale / near) ** (1 / 3) - 1 + 2 / (9 * near))
                  / math.sqrt(2 / (9 * near)))
    # Parts that a mark sets off are ordinary in paths and names, so only the others count.
    turns = sum(len(PARTS.findall(x)) - 1 for x in MARKS.split(text) if x) / (n - 1)
    runs = _reach(turns, rate, n - 1)
    spread = codes.std()
    serial = 0.0 if not spread else float(
        ((codes[1:] - codes.mean()) * (codes[:-1] - codes.mean())).mean()) / spread ** 2
    flat = min(1.0, math.erf(abs(serial) * math.sqrt(n / 2)) + 0.1)
    # Fisher's combination of three answers: chi-squared with six degrees of freedom.
    half = -(math.log(even) + math.log(runs) + math.log(flat))
    return min(1.0, math.exp(-half) * (1 + half + half * half / 2))


def random_strings(text: str, rate: float = FALSE_DISCOVERY_RATE) -> list[tuple[int, int]]:
    """Spans of strings that are too random for writing, at a false-discovery rate per text."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    if not spans:
        return []
    weights = np.array([end - start for start, end in spans], float)
    weights /= weights.mean()
    levels = np.array([writing_p_value(text[a:b]) for a, b in spans]) / weights
    order = np.argsort(levels, kind="stable")
    passed = np.flatnonzero(levels[order] <= rate * np.arange(1, len(spans) + 1) / len(spans))
    return sorted(spans[i] for i in order[:passed[-1] + 1]) if len(passed) else []


def find_secrets(text: str) -> list[Finding]:
    """All findings by start, then by the order of ``KINDS``; random strings that touch a known
    form are not repeated."""
    found = [Finding("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= 6]
    found += [Finding("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Finding("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    known = list(found)
    found += [Finding("random", a, b, a) for a, b in random_strings(text)
              if not any(a < k.end and k.start < b for k in known)]
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with every secret value replaced; names such as ``password=`` stay."""
    out, at = [], 0
    for f in sorted(find_secrets(text), key=lambda f: f.value_start):
        if f.value_start >= at:
            out += [text[at:f.value_start], mask]
        at = max(at, f.end)
    return "".join(out) + text[at:]


def _spelled(found: Iterable[Finding]) -> str:
    return ",".join(f"{f.kind}:{f.start}:{f.end}" for f in found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row: findings of each known form, a SHA-256 of their spans, and all ``spans`` as
    ``kind:start:end`` joined by commas."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [find_secrets(t) for t in strings(part.column("text"))]
            counts = [pa.array([sum(f.kind == kind for f in fs) for fs in found], pa.int64())
                      for kind in KINDS]
            known = [_spelled(f for f in fs if f.kind != "random") for fs in found]
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in known]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts[:3], pa.array(digests, pa.string()),
                 pa.array([_spelled(fs) for fs in found], pa.string()), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign bigint, "
             "n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint")


def mask_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns, with secrets masked in ``text`` and ``n_chars``, where there is
    one, counted anew for changed texts; null texts stay null."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            masked = pa.array([t and mask_secrets(t) for t in part.column("text").to_pylist()],
                              pa.string())
            names = part.schema.names
            columns = dict(zip(names, part.columns))
            if "n_chars" in names:
                same = pc.fill_null(pc.equal(masked, part.column("text")), True)
                counted = pc.utf8_length(masked).cast(part.column("n_chars").type)
                columns["n_chars"] = pc.if_else(same, part.column("n_chars"), counted)
            columns["text"] = masked
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)
    return docs.mapInArrow(run, docs.schema)

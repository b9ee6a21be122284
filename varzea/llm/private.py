"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual spellings. A character tagger adds the unusual
ones, such as a phone number without its plus sign, a card number with dots, an
e-mail address with accents or blanks, or an IPv6 address.
It is trained on labelled spans: those of the patterns in a bounded sample of
documents, each also written in other ways. The tagger reads every stretch of
text with a digit or an at sign that the patterns leave unexplained; no other
stretch can hold one of these kinds. What it finds has to pass the same checks
as a pattern match (checksum, number range, number of digits), or for addresses
a check of their shape.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from varzea.llm.tagger import WINDOW, Tagger, codes
from varzea.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 20_000  # documents looked at for labelled spans
TRAINING_WINDOWS = 2_000  # windows of text that the tagger learns from
CONTEXT = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Each match takes in a whole run of digits, so none can start inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
# Unusual spellings: letters of any script, blanks around signs, dots in brackets.
_ODD_EMAIL = re.compile(r"[^\W_][\w.%+-]* ?@ ?[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_ODD_IP = re.compile(r"(?<![0-9])([0-9]{1,3})(\[\.\]|\(\.\)| \. )([0-9]{1,3})\2([0-9]{1,3})\2([0-9]{1,3})(?![0-9])")
_LONG_IP = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!(?<!:):)(?!\w)")
LONGEST_NAME, LONGEST_HOST = 64, 255

Span = tuple[int, int, int]  # kind, start, end


def passes_checksum(digits: str) -> bool:
    """The Luhn check of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plausible(kind: int, text: str) -> bool:
    """Whether a match of a kind can be what it looks like."""
    if kind == 1:
        # Longer parts are out of range; comparing them as numbers is not needed.
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_checksum(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; leftmost matches that do
    not overlap within a kind. Implausible matches are dropped."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    if _TRIGGER.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


def _in_word(c: str) -> bool:
    """Letters of scripts with capitals, and digits; others set no blanks."""
    return "0" <= c <= "9" or c.lower() != c.upper()


def _cut(text: str, span: Span) -> bool:
    """Whether a pattern found only a part of an e-mail address, up to an accent."""
    kind, start, end = span
    return kind == 0 and ((start > 0 and _in_word(text[start - 1])) or (end < len(text) and _in_word(text[end])))


def _is_long_ip(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    # Names in code can look alike, such as abc::def.
    return len(re.findall("[0-9A-Fa-f]+", text)) > 1 and any("0" <= c <= "9" for c in text)


def _addresses(text: str, start: int, end: int) -> Iterator[Span]:
    """The whole e-mail and IP addresses that a stretch holds or touches."""
    first, last = max(0, start - LONGEST_NAME), min(len(text), end + LONGEST_HOST)
    for kind, pattern in ((0, _ODD_EMAIL), (1, _ODD_IP), (1, _LONG_IP)):
        for m in pattern.finditer(text, first, last):
            if m.start() >= end or m.end() <= start:
                continue
            if pattern is _ODD_EMAIL or (_is_long_ip(m[0]) if pattern is _LONG_IP else all(int(m[i]) <= 255 for i in (1, 3, 4, 5))):
                yield (kind, *m.span())


def unexplained(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Stretches around digits and at signs that no span covers."""
    covered = np.zeros(len(text) + 1, bool)
    for _, start, end in spans:
        covered[start:end] = True
    found: list[tuple[int, int]] = []
    for m in _TRIGGER.finditer(text):
        if covered[m.start()]:
            continue
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _spelled(kind: int, text: str, draw: np.random.Generator) -> str:
    """Another way to write a span of personal data; for IP addresses also one
    of the longer kind."""
    if kind == 0:
        name, _, host = text.partition("@")
        accent = draw.choice(list("áéíóúñüçö"))
        at = int(draw.integers(0, len(name)))
        return str(draw.choice([f"{name[:at]}{accent}{name[at + 1:]}@{host}", f"{name} @ {host}", f"{name}@ {host}", f"{name}@{accent}{host}"]))
    if kind == 1:
        groups = [f"{g:x}" for g in draw.integers(0, 65536, 8)]
        short = ":".join(groups[:2]) + "::" + ":".join(groups[2 : int(draw.integers(3, 6))])
        return str(draw.choice([":".join(groups), short, text.replace(".", "[.]"), text.replace(".", " . ")]))
    if kind == 2:
        digits = _digits(text)
        return draw.choice([".", "/", "-", " "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        return draw.choice([text[1:], "00" + text[1:], text.replace("-", "/"), "(" + text[: text.find(" ")] + ")" + text[text.find(" ") :]])
    return text


def training_windows(text: str, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Coded windows around digits and at signs, with a tag per character: 0
    outside, then for each kind one for its first character and one for the rest."""
    draw, spans = np.random.default_rng(seed), pattern_spans(text)
    out = []
    for start, end in unexplained(text, []):
        pieces, tags, at = [], [], start
        for kind, a, b in sorted((s for s in spans if start <= s[1] and s[2] <= end), key=lambda s: (s[1], -s[2])):
            if a < at:
                continue
            written = _spelled(kind, text[a:b], draw) if draw.random() < 0.5 else text[a:b]
            pieces += [text[at:a], written]
            tags += [0] * (a - at) + [1 + 2 * kind] + [2 + 2 * kind] * (len(written) - 1)
            at = b
        pieces.append(text[at:end])
        tags += [0] * (end - at)
        coded = codes("".join(pieces))
        for i in range(0, max(1, len(coded) - CONTEXT), WINDOW):
            window, marks = np.zeros(WINDOW, "int64"), np.zeros(WINDOW, "int64")
            part = coded[i : i + WINDOW]
            window[: len(part)], marks[: len(part)] = part, tags[i : i + WINDOW]
            out.append((window, marks))
    return out


def fit_tagger(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``windows`` windows of about ``documents``
    documents, the same on every run. None if there is nothing to learn from."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (hash_, i, w.tolist(), t.tolist())
                for hash_, text in zip(batch["hash"], batch["text"])
                for i, (w, t) in enumerate(training_windows(text, hash_ % 2**32))
            ]
            yield pd.DataFrame(rows, columns=["hash", "i", "window", "tags"])

    share = min(1.0, documents / max(1, docs.count()))
    hashed = docs.select(F.xxhash64("doc_id").alias("hash"), "text").filter("text RLIKE '[0-9@]'")
    drawn = hashed.filter(F.pmod("hash", F.lit(1_000_000)) < 1_000_000 * share)
    labelled = drawn.mapInPandas(label, "hash bigint, i int, window array<int>, tags array<int>")
    found = labelled.orderBy(F.xxhash64("hash", "i"), "window").limit(windows).toPandas()
    if found.empty:
        return None
    return Tagger(1 + 2 * len(KINDS)).train(np.array(found["window"].tolist()), np.array(found["tags"].tolist()))


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger adds to the ``known`` ones. They overlap only those
    that hold a part of an address."""
    known = [[s for s in spans if not _cut(text, s)] for text, spans in zip(texts, known)]
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in unexplained(text, known[i])]
    added: list[list[Span]] = [[] for _ in texts]

    def add(i: int, span: Span) -> None:
        if not any(x < span[2] and span[1] < y for _, x, y in known[i] + added[i]):
            added[i].append(span)

    for (i, at, end), tags in zip(places, tagger.tag([texts[i][a:b] for i, a, b in places])):
        # The shape alone tells an address without blanks; the tagger has to
        # confirm others, as "a @ b.mean" can be code.
        for span in _addresses(texts[i], at, end):
            if " " not in texts[i][span[1] : span[2]] or tags[max(0, span[1] - at) : span[2] - at].any():
                add(i, span)
        starts = np.flatnonzero(tags % 2 == 1)
        for s in starts.tolist():
            kind, e = int(tags[s]) // 2, s + 1
            while e < len(tags) and tags[e] == tags[s] + 1:
                e += 1
            a, b = at + s, at + e
            found = texts[i][a:b]
            groups = re.findall("[0-9]+", found)
            whole = not (a and texts[i][a - 1].isalnum()) and not (b < len(texts[i]) and texts[i][b].isalnum())
            shaped = kind == 2 or (kind == 3 and len(groups) > 1 and len(_digits(found)) > 9)
            if shaped and whole and plausible(kind, found):
                add(i, (kind, a, b))
    return added


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text by kind and start; the last entry says whether a
    fixed pattern found it."""
    fixed = [pattern_spans(t) for t in texts]
    added = tagged_spans(texts, fixed, tagger) if tagger else [[] for _ in texts]
    return [sorted([(*s, True) for s in f] + [(*s, False) for s in a]) for f, a in zip(fixed, added)]


def find_private(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``_doc`` with ``_spans``: kind, start, end
    (exclusive, in characters) and whether a fixed pattern found it, ordered by
    kind and start. A null text has none. Whole texts are read."""
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    @pandas_udf("array<struct<kind:int,start:int,end:int,fixed:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = all_spans([t or "" for t in texts], sent.value)
        return pd.Series([[dict(zip(("kind", "start", "end", "fixed"), s)) for s in row] for row in found])

    packed = docs.select(F.struct("*").alias("_doc"))
    return packed.select("_doc", spans(F.col("_doc")[text].cast("string")).alias("_spans"))


def redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans the first one names the whole stretch."""
    merged: list[list[int]] = []
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, kind])
    out, at = [], 0
    for start, end, kind in merged:
        out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = end
    return "".join([*out, text[at:]])


def redact_private(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns
    stay, and ``n_chars``, if there, is counted anew where the text changed."""
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    @pandas_udf("string")
    def changed(texts: pd.Series) -> pd.Series:
        """The new text, or null where nothing is to be replaced."""
        found = all_spans([t or "" for t in texts], sent.value)
        return pd.Series([redacted(t, s) if s else None for t, s in zip(texts, found)], dtype=object)

    new = docs.select(F.struct("*").alias("_doc")).select("_doc", changed(F.col("_doc.text")).alias("_new"))
    columns = {
        "text": F.coalesce("_new", F.col("_doc.text")),
        "n_chars": F.coalesce(F.length("_new").cast("long"), F.col("_doc.n_chars")) if "n_chars" in docs.columns else None,
    }
    return new.select(*[columns.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def private_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, and spans as kind:start:end."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_private(docs, fit_tagger(docs))
    fixed = F.filter("_spans", lambda s: s["fixed"])
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "_doc.doc_id",
        *[counted(kind) for kind in range(len(KINDS))],
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("_spans")).alias("spans"),
    )

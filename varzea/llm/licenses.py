"""License scan: ordered signature rules over the words of a text.

A signature is a regular expression over normalised text: lower-case words of
letters and digits with single blanks between, so punctuation, line breaks and
comment marks cannot hide a match. Every license below has a name pattern and
an identifier; four rules come from each, strongest first:

=======  ======================================================
rank 0   tag: ``SPDX-License-Identifier: <identifier>``
rank 1   grant: "licensed under the terms of the <name>"
rank 2   link to the license text
rank 3   the name alone
=======  ======================================================

A text first has to hold the keyword of any rule (a few cheap searches), and
then a rule's own keyword, before the rule's expression runs. Keywords are
searched in the normalised text and stand in every match of their rule.
Detections often overlap: "GNU Lesser General Public License version 3" holds
"General Public License". A detection is dropped if it lies within another one
of the same or a stronger rank.

Everything runs inside each row with built-in functions: no shuffle, so hot
sources and repeated rows do not matter.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.tables import corpus_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words before A-Z is lowered: letters, digits and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases whose every place is reported, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

_V = r"(?: version| v)?"

# Label, keyword, name pattern, identifier as words, link as words.
LICENSES = (
    ("0bsd", "zero clause", r"(?:bsd zero clause|zero clause bsd) license", "0bsd", "opensource org licenses 0bsd"),
    ("afl-3.0", "academic free", rf"academic free license{_V} 3 0", "afl 3 0", "opensource org licenses afl 3 0"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_V} 3(?: 0)?", "agpl 3 0(?: only| or later)?", "gnu org licenses agpl"),
    ("apache-1.1", "apache", rf"apache (?:software )?license{_V} 1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", rf"apache (?:software )?license{_V} 2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("artistic-1.0", "artistic license", rf"artistic license{_V} 1 0", "artistic 1 0", "opensource org licenses artistic 1 0"),
    ("artistic-2.0", "artistic license", rf"artistic license{_V} 2 0", "artistic 2 0", "opensource org licenses artistic 2 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: simplified)? license", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license", "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) license", "bsd 4 clause", "spdx org licenses bsd 4 clause"),
    ("bsl-1.0", "boost software", rf"boost software license(?:{_V} 1 0)?", "bsl 1 0", "boost org license 1 0"),
    ("busl-1.1", "business source", rf"business source license(?:{_V} 1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    ("cc-by-3.0", " 3 0 ", r"(?:cc by|creative commons attribution) 3 0(?: unported)?", "cc by 3 0", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", " 4 0 ", r"(?:cc by|creative commons attribution) 4 0(?: international)?", "cc by 4 0", "creativecommons org licenses by 4 0"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc 3 0", "cc by nc 3 0", "creativecommons org licenses by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc 4 0", "cc by nc 4 0", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-nd-4.0", "cc by nc", r"cc by nc nd 4 0", "cc by nc nd 4 0", "creativecommons org licenses by nc nd 4 0"),
    ("cc-by-nc-sa-3.0", "cc by nc", r"cc by nc sa 3 0", "cc by nc sa 3 0", "creativecommons org licenses by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc by nc", r"cc by nc sa 4 0", "cc by nc sa 4 0", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd 4 0", "cc by nd 4 0", "creativecommons org licenses by nd 4 0"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa 3 0", "cc by sa 3 0", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa 4 0", "cc by sa 4 0", "creativecommons org licenses by sa 4 0"),
    ("cc-by-nc", "commons attribution", r"creative commons attribution non ?commercial", "cc by nc", "creativecommons org licenses by nc"),
    ("cc-by-sa", "commons attribution", r"creative commons attribution share ?alike", "cc by sa", "creativecommons org licenses by sa"),
    ("cddl-1.0", "development and distribution", rf"common development and distribution license(?:{_V} 1 0)?", "cddl 1 0", "opensource org licenses cddl 1 0"),
    ("cecill-2.1", "cecill", rf"cecill(?: free software)? license(?:{_V} 2 1)?", "cecill 2 1", "cecill info licences"),
    ("cpl-1.0", "common public", rf"common public license(?:{_V} 1 0)?", "cpl 1 0", "opensource org licenses cpl1 0"),
    ("ecl-2.0", "educational community", rf"educational community license(?:{_V} 2 0)?", "ecl 2 0", "opensource org licenses ecl 2 0"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_V} 1 0", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_V} 2 0", "epl 2 0", "eclipse org legal epl 2 0"),
    ("eupl-1.2", "european union", rf"european union public licen[cs]e(?:{_V} 1 2)?", "eupl 1 2", "joinup ec europa eu collection eupl"),
    ("gfdl-1.3", "free documentation", rf"(?:gnu )?free documentation license(?:{_V} 1 3)?", "gfdl 1 3(?: only| or later)?", "gnu org licenses fdl"),
    ("gpl-1.0", "public license", rf"(?:gnu )?general public license{_V} 1(?: 0)?", "gpl 1 0(?: only| or later)?", "gnu org licenses gpl 1 0"),
    ("gpl-2.0", "public license", rf"(?:gnu )?general public license{_V} 2(?: 0)?", "gpl 2 0(?: only| or later)?", "gnu org licenses gpl 2 0"),
    ("gpl-3.0", "public license", rf"(?:gnu )?general public license{_V} 3(?: 0)?", "gpl 3 0(?: only| or later)?", "gnu org licenses gpl 3 0"),
    ("isc", " isc license", r"isc license", "isc", "opensource org licenses isc"),
    ("lgpl-2.0", "library general", rf"(?:gnu )?library general public license(?:{_V} 2(?: 0)?)?", "lgpl 2 0(?: only| or later)?", "gnu org licenses lgpl 2 0"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{_V} 2 1", "lgpl 2 1(?: only| or later)?", "gnu org licenses lgpl 2 1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_V} 3(?: 0)?", "lgpl 3 0(?: only| or later)?", "gnu org licenses lgpl 3 0"),
    ("lppl-1.3c", "latex project", rf"latex project public license(?:{_V} 1 3c?)?", "lppl 1 3c", "latex project org lppl"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: license)?", "mit 0", "spdx org licenses mit 0"),
    ("mit", " mit ", r"mit(?: x11| expat)? license", "mit", "opensource org licenses mit"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V} 1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_V} 2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    ("ms-pl", "microsoft public", r"microsoft public license", "ms pl", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license", "ms rl", "opensource org licenses ms rl"),
    ("ncsa", "university of illinois", r"university of illinois(?: ncsa)? open source license", "ncsa", "opensource org licenses ncsa"),
    ("odbl-1.0", "database license", rf"open (?:data commons open )?database license(?:{_V} 1 0)?", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "data commons", r"open data commons attribution license", "odc by 1 0", "opendatacommons org licenses by"),
    ("ofl-1.1", "open font", rf"(?:sil )?open font license(?:{_V} 1 1)?", "ofl 1 1", "scripts sil org ofl"),
    ("openssl", "openssl license", r"openssl license", "openssl", "openssl org source license"),
    ("osl-3.0", "open software", rf"open software license{_V} 3 0", "osl 3 0", "opensource org licenses osl 3 0"),
    ("php-3.01", "php license", rf"php license(?:{_V} 3 01)?", "php 3 01", "php net license 3 01"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql", "opensource org licenses postgresql"),
    ("psf-2.0", "python software", r"python software foundation license(?: version 2)?", "psf 2 0", "docs python org license"),
    ("sspl-1.0", "server side", rf"server side public license(?:{_V} 1)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", "unlicense", "unlicense org"),
    ("upl-1.0", "universal permissive", rf"universal permissive license(?:{_V} 1 0)?", "upl 1 0", "opensource org licenses upl"),
    ("vim", " vim license", r"vim license", "vim", "vimhelp org uganda"),
    ("wtfpl", "want to public", r"do what the \w+ you want to public license", "wtfpl", "wtfpl net"),
    ("w3c", "w3c software", r"w3c software(?: notice)?(?: and)? license", "w3c", "w3 org consortium legal"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", "zlib", "opensource org licenses zlib"),
    ("zpl-2.1", "zope", rf"zope public license(?:{_V} 2 1)?", "zpl 2 1", "opensource org licenses zpl"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in) the public domain", "public domain", "creativecommons org publicdomain mark"),
)

_GRANT = (
    r"(?:(?:re)?licensed|released|distributed|redistributed|available|provided|published|covered|governed)"
    r"(?: to you)?(?: under| by)(?: the)?(?: terms of)?(?: the)?(?: gnu)? "
)
CONFIDENCE = (1.0, 0.95, 0.9, 0.8)


def signature_rules() -> list[tuple[str, str, int, str]]:
    """(label, keyword, rank, expression) of every rule, four per license."""
    rules = []
    for label, keyword, name, tag, link in LICENSES:
        rules += [
            (label, "spdx license identifier", 0, f"spdx license identifier {tag}"),
            (label, keyword, 1, f"{_GRANT}(?:{name})"),
            (label, " ".join(link.split(" ")[:2]), 2, link),
            (label, keyword, 3, name),
        ]
    return rules


def gate_words() -> list[str]:
    """The fewest keywords of which every match of any rule or phrase has one."""
    words = {keyword for _, keyword, _, _ in signature_rules()} | {phrase for phrase, _ in PHRASES}
    return sorted(w for w in words if not any(other in w for other in words - {w}))


def _starts(words: Column, expression: Column) -> Column:
    """Word positions, from 0, at which ``expression`` matches."""
    marked = F.split(F.regexp_replace(words, expression, F.lit("\x01$0")), " ")
    # The text starts with a blank, so word 0 is the second piece.
    at = F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), (i - 1).cast("long")))
    return F.filter(at, lambda i: i.isNotNull())


def _whole_words(expression: str) -> str:
    return f"(?<= )(?:{expression})(?= )"


def _without_contained(found: Column) -> Column:
    """Drops detections that lie within another of the same or a stronger rank.

    In order of start, longest first, whatever could contain a detection comes
    before it. So it suffices to know how far each rank has reached."""
    ranks = range(len(CONFIDENCE))
    kind = "array<struct<start:bigint,end:bigint,rank:int,label:string>>"
    begin = F.struct(*[F.lit(-1).cast("long").alias(f"r{r}") for r in ranks], F.array().cast(kind).alias("kept"))

    def step(seen: Column, d: Column) -> Column:
        end = -d["backwards"]
        reach = F.greatest(*[F.when(d["rank"] >= r, seen[f"r{r}"]).otherwise(F.lit(-1).cast("long")) for r in ranks])
        one = F.array(F.struct(d["start"].alias("start"), end.alias("end"), d["rank"].alias("rank"), d["label"].alias("label")))
        return F.struct(
            *[F.when(d["rank"] == r, F.greatest(seen[f"r{r}"], end)).otherwise(seen[f"r{r}"]).alias(f"r{r}") for r in ranks],
            F.when(reach >= end, seen["kept"]).otherwise(F.concat(seen["kept"], one)).alias("kept"),
        )

    return F.aggregate(F.sort_array(found), begin, step, lambda seen: seen["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``_doc`` with what its whole text holds.

    ``_n_words``: words of the text. ``_places``: every place of the phrases,
    as (start, label). ``_found``: detections left after suppression, as
    (start, end, rank, label), ends exclusive, positions in words from 0.
    A null text is empty: no words, no places, no detections."""
    raw = F.coalesce(F.col("_doc")[text], F.lit(""))
    packed = docs.select(F.struct("*").alias("_doc"))
    lowered = F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, SEPARATORS, " ")), F.lit(" "))
    normal = packed.select("_doc", F.regexp_count(raw, F.lit(WORD)).cast("long").alias("_n_words"), spaced.alias("_normal"))
    # An array function's argument is computed once for all its searches.
    passes = F.exists(F.array("_normal"), lambda t: reduce(or_, [t.contains(w) for w in gate_words()]))
    gated = normal.select("_doc", "_n_words", F.when(passes, F.col("_normal")).alias("_spaced"))
    s = F.col("_spaced")
    no_places = F.array().cast("array<struct<start:bigint,label:string>>")

    def places_of(phrase: str, label: str) -> Column:
        starts = _starts(s, F.lit(_whole_words(phrase)))
        places = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
        return F.when(s.contains(f" {phrase} "), places).otherwise(no_places)

    places = F.concat(*[places_of(phrase, label) for phrase, label in PHRASES])
    rules = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(rank).alias("rank"), F.lit(_whole_words(e)).alias("e")
            )
            for label, keyword, rank, e in signature_rules()
        ]
    )
    matching = F.filter(rules, lambda r: s.contains(r["keyword"]) & F.regexp_like(s, r["e"]))

    def detections(r: Column) -> Column:
        spans = F.arrays_zip(_starts(s, r["e"]).alias("start"), F.regexp_extract_all(s, r["e"], F.lit(0)).alias("words"))
        return F.transform(
            spans,
            lambda d: F.struct(
                d["start"].alias("start"),
                (-(d["start"] + F.size(F.split(d["words"], " ")))).alias("backwards"),
                r["rank"].alias("rank"),
                r["label"].alias("label"),
            ),
        )

    matched = gated.select("_doc", "_n_words", places.alias("_places"), s, F.when(s.isNotNull(), matching).alias("_rules"))
    found = matched.select("_doc", "_n_words", "_places", F.flatten(F.transform("_rules", detections)).alias("_all"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,rank:int,label:string>>")
    return found.select(
        "_doc",
        "_n_words",
        F.coalesce("_places", no_places).alias("_places"),
        F.coalesce(F.when(F.size("_all") > 0, _without_contained(F.col("_all"))), none).alias("_found"),
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detected licenses of every document.

    ``score`` is the confidence of the strongest detection: 1 for a tag, 0.8
    for a bare name, 0.5 for a phrase alone, 0 for none."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs)
    base = F.transform("_places", lambda p: p["label"])
    labels = F.concat(base, F.transform("_found", lambda d: d["label"]))
    starts = F.transform("_places", lambda p: p["start"])
    strongest = F.array_min(F.transform("_found", lambda d: d["rank"]))
    confidence = F.get(F.array(*[F.lit(c) for c in CONFIDENCE]), strongest)
    return scanned.select(
        "_doc.doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.coalesce(confidence, F.when(F.size("_places") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"),
        F.size("_found").cast("long").alias("n_found"),
    )

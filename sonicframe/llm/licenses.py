"""License scan: find license tags, names, notices and texts in documents with Spark expressions.

A scan has three steps. Keywords, the first words of all signatures, mark the places of a text at
which a signature could start. At each of them the ordered signatures of that keyword are tried on
what follows, and the first match counts. Last, a match that lies inside another one of at least its
strength is dropped: of "Apache License, Version 2.0" only the exact version remains.

Apart from that, three plain phrases are counted word by word (``PHRASES``).
"""

from __future__ import annotations

import json
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.functions.columns import let
from sonicframe.llm.license_rules import SIGNATURES

#: Phrases that are counted wherever their words stand next to each other, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_REACH = 300  # characters that a signature can span
_STRENGTHS = 4
_LETTERS = 2  # the first letters of a keyword, by which its signatures are looked up
_BREAK = "[^0-9A-Za-z]{1,12}"

# Words are letters, digits and every non-ASCII character. Java tests a class of single characters
# much faster than one of ranges, so the ASCII ones are listed.
_ASCII_WORD = "".join(chr(c) for c in range(128) if chr(c).isalnum())
_WORD = f"[{_ASCII_WORD}\\x80-\\x{{10FFFF}}]"
_NO_WORD = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]"


def signatures() -> list[tuple[str, str, int, str]]:
    """Opening, label, strength and regular expression of each signature, in order. The opening is
    the plain text with which all matches start; its first word is the keyword. Each license also
    has the tag ``SPDX-License-Identifier`` with its name."""
    rows = [line.split(" ", 2) for line in SIGNATURES.strip().splitlines()]
    names = sorted({label for strength, label, _ in rows if strength != "1"}, key=lambda name: (-len(name), name))
    tags = [["4", name, "spdx license identifier " + " ".join(re.findall("[a-z0-9]+", name))] for name in names]
    return [(re.match(r"(?:[a-z0-9 ](?!\?))+", rule)[0], label, int(strength), f"(?is)^{rule.replace(' ', f'(?:{_BREAK})')}(?![0-9A-Za-z])")
            for strength, label, rule in tags + rows]


def _places() -> str:
    """A regular expression that matches, without taking a character, where a keyword starts."""
    words = sorted({opening.split()[0] for opening, *_ in signatures()})
    starts = [f"{letter}(?:{'|'.join(word[1:] for word in group)})" for letter, group in groupby(words, lambda word: word[0])]
    first = "".join(sorted({word[0] for word in words}))
    return f"(?is)(?=[{first}{first.upper()}])(?<![{_ASCII_WORD}])(?=((?:{'|'.join(starts)}).{{0,{_REACH}}}))"


def detections(text: Column) -> Column:
    """License detections in a text, in order: label, strength, and start and length in characters.
    The text may be null or empty; both have none."""
    # One constant, which Spark reads once while it plans.
    by_letters = groupby(sorted(signatures(), key=lambda rule: rule[0][:_LETTERS]), lambda rule: rule[0][:_LETTERS])
    fields = ("opening", "label", "strength", "pattern")
    rules = F.from_json(F.lit(json.dumps({letters: [dict(zip(fields, rule)) for rule in group] for letters, group in by_letters})),
                        "map<string,array<struct<opening:string,label:string,strength:int,pattern:string>>>")
    none = F.array().cast("array<struct<label:string,strength:int,start:int,length:int>>")

    def first_match(found: Column) -> Column:
        hits = let(F.lower(F.regexp_replace(F.substring(found, 1, 100), _BREAK, " ")), lambda words: F.filter(
            F.try_element_at(rules, F.substring(words, 1, _LETTERS)), lambda rule: F.startswith(words, rule["opening"]) & F.regexp_like(found, rule["pattern"])))
        return let(F.get(hits, 0), lambda rule: F.when(rule.isNotNull(), F.struct(
            rule["label"].alias("label"), rule["strength"].alias("strength"), F.length(F.regexp_substr(found, rule["pattern"])).alias("length"))))

    def step(state: Column, piece: Column) -> Column:
        # ends[s - 1] is where the matches of strength s or more that have started so far end.
        hit, start = piece["hit"], state["next"]
        end = start + hit["length"]
        kept = hit.isNotNull() & (F.get(state["ends"], hit["strength"] - 1) < end)
        match = F.struct(hit["label"].alias("label"), hit["strength"].alias("strength"), start.alias("start"), hit["length"].alias("length"))
        return F.struct(
            (start + piece["size"]).alias("next"),
            F.when(kept, F.transform(state["ends"], lambda e, s: F.when(s < hit["strength"], F.greatest(e, end)).otherwise(e))).otherwise(state["ends"]).alias("ends"),
            F.when(kept, F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    def scan(places: Column) -> Column:
        # The text falls into pieces that start at the places; one more may come before the first.
        pieces = F.split(text, _places(), -1)
        sized = let(F.size(pieces) - F.size(places), lambda before: F.transform(
            pieces, lambda piece, i: F.struct(F.length(piece).alias("size"), F.when(i >= before, first_match(F.get(places, i - before))).alias("hit"))))
        start = F.struct(F.lit(0).alias("next"), F.array_repeat(F.lit(0), _STRENGTHS).alias("ends"), none.alias("found"))
        return F.aggregate(sized, start, step, lambda state: state["found"])

    return let(F.regexp_extract_all(text, F.lit(_places()), 1), lambda places: F.when(F.size(places) > 0, scan(places)).otherwise(none))


def _words(text: Column) -> Column:
    """Number of words. Each word and what surrounds it becomes one letter, which costs far less than
    listing the words; the word put in front keeps texts without any from staying as they are."""
    return F.length(F.regexp_replace(F.concat(F.lit("a "), text), f"{_WORD}++{_NO_WORD}*+", "a")).cast("long") - 1


def license_scan(documents: DataFrame) -> DataFrame:
    """Find licenses in every whole text of ``documents`` (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``phrases`` (the occurrences of ``PHRASES`` as written),
    ``first_word`` and ``last_word`` (where the first and the last of them start, in words from 0;
    null without any) and ``detections`` (label, strength, start, length; places in characters).

    Words are runs of letters, digits and non-ASCII characters, A-Z equal to a-z. A null text is
    empty. Each row is handled by itself, so repeated rows and ids give repeated results; other
    columns are ignored, and an empty table gives no rows.
    """
    between = f"{_NO_WORD}+"
    phrase = f"(?i)(?<!{_WORD})(?:{'|'.join(p.replace(' ', between) for p in PHRASES)})(?!{_WORD})"
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", _words(F.col("text")).alias("n_words"), F.regexp_extract_all("text", F.lit(phrase), 0).alias("phrases"))
    some = F.size("phrases") > 0
    return rows.select(
        "doc_id", "n_words", "phrases",
        F.when(some, _words(F.get(F.split("text", phrase, 2), 0))).alias("first_word"),
        F.when(some, F.col("n_words") - _words(F.element_at(F.split("text", phrase, -1), -1)) - _words(F.element_at("phrases", -1))).alias("last_word"),
        detections(F.col("text")).alias("detections"))


def license_labels(documents: DataFrame) -> DataFrame:
    """Per document the number and places of the plain phrases, the labels of the phrases and of all
    licenses found, and as score how strong the surest sign is (0 without any, 1 for a tag). The label
    ``unknown`` stands only where no license is named."""
    labels = F.create_map(*[F.lit(x) for p, label in PHRASES.items() for x in (p.split()[0], label)])
    own = F.transform("phrases", lambda p: labels[F.lower(F.regexp_substr(p, F.lit("^[A-Za-z]+")))])
    named = F.filter("detections.label", lambda label: label != "unknown")
    found = F.when(F.size(F.concat(own, named)) > 0, named).otherwise(F.col("detections.label"))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    strongest = F.greatest(F.when(F.size("phrases") > 0, 2).otherwise(0), F.array_max("detections.strength"))
    return license_scan(documents).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), "first_word", "last_word",
        joined(own).alias("base_labels"), joined(F.concat(own, found)).alias("labels"),
        (strongest / _STRENGTHS).alias("score"))

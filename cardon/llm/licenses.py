"""Licence statements in whole texts, found by a positional index of rare words.

Licence templates and phrases are indexed by their rarest word, by how many documents hold it. A text is looked up
only where such a word stands. There the template is laid over the text at the word's place, its key phrase
must match word for word, and the share of its other words that match gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.llm.tables import read_table, whole_text

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A licence statement; ``phrase`` is the part that must stand there."""

    label: str
    text: str
    phrase: str


# Phrases that count on their own, with the label they give.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("mit", "released under the mit license", "the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
)


def lower_words(text: str) -> Column:
    """The words of a text with A-Z in lower case; NULL has none.

    The Kelvin sign is the one other character whose lower case is an ASCII letter, so it is replaced first.
    """
    plain = F.lower(F.replace(whole_text(text), F.lit("K"), F.lit("ß")))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def word_frequencies(docs: DataFrame, words: str, of: set[str]) -> dict[str, int]:
    """In how many rows each word of the small set ``of`` stands."""
    present = F.array_intersect(words, F.array(*map(F.lit, sorted(of))))
    return {r["w"]: r["count"] for r in docs.select(F.explode(present).alias("w")).groupBy("w").count().collect()}


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """All rows of ``docs`` with what stands in their texts.

    ``n_words``; ``places``, the word at which each of ``phrases`` begins, every time it stands there; ``base_labels``, the
    labels of those; ``labels``, with the labels of matching ``templates``; and ``score``, the best share of a template's
    words found in place (1 for a whole phrase of its own, 0 without any label). Labels are sorted.
    NULL and blank texts have no words. Columns of ``docs`` named like an added one are replaced.
    """
    added = ("n_words", "places", "base_labels", "labels", "score")
    docs = docs.drop(*added)
    worded = docs.withColumn("_words", lower_words(text))
    statements = [(t, t.phrase.split()) for t in (*phrases, *templates)]
    seen = word_frequencies(worded, "_words", {w for _, phrase in statements for w in phrase})
    # The rarest word of a key phrase and its place there.
    anchors = [min(range(len(phrase)), key=lambda i: (seen.get(phrase[i], 0), i)) for _, phrase in statements]
    rare = sorted({phrase[a] for (_, phrase), a in zip(statements, anchors, strict=True)})
    hits = F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(rare), i)))
    found = worded.withColumn("_hits", hits)

    def places(phrase: list[str], anchor: int) -> Column:
        """Where ``phrase`` begins, looked up at its anchor only."""
        stands = F.filter("_hits", lambda p: (p >= anchor)
                          & (F.slice("_words", p - anchor + 1, len(phrase)) == _literal(phrase)))
        return F.transform(stands, lambda p: p - anchor)

    def best_share(at: str, template: list[str], phrase: list[str]) -> Column:
        """The largest share of ``template`` found in place around its key phrases, which begin at the words ``at``."""
        before = next(i for i in range(len(template)) if template[i : i + len(phrase)] == phrase)

        def share(p: Column) -> Column:
            hits = [F.coalesce((F.get("_words", p + (i - before)) == w).cast("int"), F.lit(0))
                    for i, w in enumerate(template)]
            return sum(hits[1:], hits[0]) / len(template)

        return F.array_max(F.transform(at, share))

    names = [f"_at{i}" for i in range(len(statements))]
    found = found.withColumns({n: places(phrase, a) for n, (_, phrase), a in zip(names, statements, anchors, strict=True)})
    labels = [F.when(F.size(n) > 0, F.lit(t.label)) for n, (t, _) in zip(names, statements, strict=True)]
    shares = [best_share(n, t.text.split(), phrase) for n, (t, phrase) in zip(names, statements, strict=True)]

    def joined(some: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*some)))), ",")

    base = len(phrases)
    return found.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.array_sort(F.concat(*names[:base])).alias("places"), joined(labels[:base]).alias("base_labels"),
        joined(labels).alias("labels"),
        F.coalesce(F.array_max(F.array(*shares)), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    rows = scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                       F.array_min("places").cast("long").alias("first_word"),
                       F.array_max("places").cast("long").alias("last_word"), "base_labels", "labels", "score")

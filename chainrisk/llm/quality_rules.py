"""Quality rules that clean line by line before judging the document.

Every line is tested for excess punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too much of its text with them
is rejected. All of it is column expressions on one row: nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.columns import WORD_GAP, let, words
from chainrisk.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"

# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "accept cookies",
    "all rights reserved",
    "click here to subscribe",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of what a document may lose.

    A line fails when it has more than ``free_marks`` punctuation marks and they
    are over ``max_mark_share`` of its characters; when it has more than
    ``free_separators`` menu separators and one or more for every
    ``menu_item_chars`` characters; or when it holds a boilerplate phrase and is
    no longer than ``boilerplate_chars``.
    """

    free_marks: int = 5
    max_mark_share: float = 0.12
    free_separators: int = 2
    menu_item_chars: int = 40
    boilerplate_chars: int = 200
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_share: float = 0.5


def _line_passes(line: Column, rules: LineRules) -> Column:
    size = F.length(line)
    punctuation = F.regexp_count(line, F.lit(r"\p{Punct}")) > F.greatest(
        F.lit(rules.free_marks), size * F.lit(rules.max_mark_share)
    )
    navigation = F.regexp_count(line, F.lit("[|»›•·]")) > F.greatest(
        F.lit(rules.free_separators), size / F.lit(rules.menu_item_chars)
    )
    phrases = F.exists(F.array(*map(F.lit, BOILERPLATE)), lambda phrase: F.contains(F.lower(line), phrase))
    return ~(punctuation | navigation | ((size <= rules.boilerplate_chars) & phrases))


def _repeated_words(w: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
            hits = F.filter(s, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
            return F.sort_array(F.transform(hits, lambda x: x["at"]))

        # Windows that start less than three words apart share words.
        return F.aggregate(
            let(placed, repeated),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(w) < 3, 0).otherwise(counted)


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the rule columns and ``clean_text`` to every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_removed_lines``, ``base_failed``, ``kept`` and
    ``clean_text`` (the lines that pass, with their line breaks); input columns
    of those names are replaced. A NULL text counts as empty, and an empty text
    has no words, so it fails the base rules. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        passing = F.filter(lines, lambda x: _line_passes(x, rules))
        return let(
            worded,
            lambda full: let(
                passing,
                lambda good: F.struct(
                    (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                    (F.size(lines) - F.size(good)).cast("long").alias("n_removed_lines"),
                    F.length(F.array_join(lines, "")).alias("size"),
                    F.length(F.array_join(good, "")).alias("left"),
                    F.array_join(good, "\n").alias("clean_text"),
                ),
            ),
        )

    judged = docs.withColumns(
        {
            "__words": let(words(F.col("text")), of_words),
            "__lines": let(F.split(text, "\n"), of_lines),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        }
    )
    w, lines = F.col("__words"), F.col("__lines")
    base_failed = (w["n_words"] < rules.min_words) | (w["n_repeat_words"] > w["n_words"] * F.lit(rules.max_repeat_share))
    lost_much = lines["size"] - lines["left"] > lines["size"] * F.lit(rules.max_lost_share)
    return judged.withColumns(
        {
            **{c: w[c] for c in ("n_words", "word_chars", "n_repeat_words")},
            **{c: lines[c] for c in ("n_dup_lines", "n_removed_lines", "clean_text")},
            "base_failed": base_failed,
            "kept": ~(base_failed | lost_much),
        }
    ).drop("__words", "__lines")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality figures and the verdict of every document."""
    return judge_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_lines",
    )

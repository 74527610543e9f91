"""Quality rules on whole texts, with DataFrame functions only.

Beside two base rules (too few words, mostly repeated passages), a document is
judged by how far it diverges from natural text: its histogram of character
classes, and its histogram of single common words, are compared with those of each
language by the Jensen-Shannon distance (base 2, 0 to 1). A document stays if
they are near those of one language. The references are learned from all
documents that name a language and aren't too short to judge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Patterns of the character classes besides lower-case letters, which come first, and all others, which come last.
CHAR_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()\-]"}

MIN_WORDS = 50
MIN_CHARS = 300
MOST_REPEATED_PERCENT = 50
COMMON_WORDS = 20
TRACKED_WORDS = 5_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept"]
#: A document fails if one histogram is this far from the language, or if both are clearly off.
FAR = 0.3
OFF = 0.2
#: The same for common words: in a short text, chance alone moves their shares, by a square distance that falls with the number of words.
FAR_WORDS = 0.2
CHANCE = 4.5


@dataclass(frozen=True)
class References:
    """What texts of each language are like: shares of the character classes, the last for all others, and of each common word."""

    chars: dict[str, list[float]]
    common: dict[str, dict[str, float]]


def _hits(text: Column, pattern: str) -> Column:
    """Characters of `text` that match a pattern of one character."""
    return F.length(text) - F.length(F.regexp_replace(text, F.lit(f"{pattern}+"), F.lit("")))


def _with_repeated_words(measured: DataFrame) -> DataFrame:
    """Add n_repeat_words: words within windows of three words that occur twice or more in the text, the first occurrence included.

    Each array is a column of its own, so that a step over its elements doesn't build it again.
    """
    windows, ordered, places = F.col("_windows"), F.col("_ordered"), F.col("_places")
    same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
    return (measured
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_windows", F.slice(F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))),
                                            F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))))
            .withColumn("_windows", F.when(F.size(F.array_distinct(windows)) < F.size(windows), windows).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_ordered", F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
            # In order of hash, a repeated window has an equal neighbour; its place is then given back in text order.
            .withColumn("_places", F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
            .withColumn("n_repeat_words", F.aggregate(F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
                                                      F.lit(0), lambda x, y: x + y).cast("long"))
            .drop("_hashes", "_windows", "_ordered", "_places"))


def _with_char_shares(docs: DataFrame, text: Column) -> DataFrame:
    """Add word_chars, n_symbols and `_chars`, the shares of the character classes in the text's words.

    Most characters are lower-case letters; the other classes are counted in what is left without them.
    """
    rest = F.col("_rest")
    out = (docs.withColumn("_marked", F.regexp_replace(text, r"\p{Ll}+", ""))
           .withColumn("_lower", F.length(text) - F.length("_marked"))
           .withColumn("_rest", F.regexp_replace("_marked", r"[\x20\x09-\x0D]+", ""))
           .withColumns({"word_chars": (F.col("_lower") + F.length(rest)).cast("long"), "n_symbols": _hits(rest, SYMBOLS).cast("long")}
                        | {f"_{name}": _hits(rest, pattern) for name, pattern in CHAR_CLASSES.items()}))
    counts = [F.col("_lower"), *[F.col(f"_{name}") for name in CHAR_CLASSES]]
    counts.append(F.col("word_chars") - sum(counts[1:], counts[0]))
    return (out.withColumn("_chars", F.array(*[c / F.greatest("word_chars", F.lit(1)) for c in counts]))
            .drop("_marked", "_lower", "_rest", *[f"_{name}" for name in CHAR_CLASSES]))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of the base rules, and `_words` and `_chars`, to `docs`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(text, WORD_GAP), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
    })
    return (_with_char_shares(_with_repeated_words(out), text).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_lines")
      .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))))


def _word_counts(text: Column, words: list[str]) -> Column:
    """How often each of `words` stands in a text that has two spaces between words, and one at each end."""
    return F.array(*[(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(f" {w} "), F.lit("")))) / F.lit(len(w.encode()) + 2) for w in words])


def _word_shares(counts: Column, words: list[str], own: dict[str, float]) -> Column:
    """Shares of a language's own common words among the text's words, and of all others."""
    total = F.greatest("n_words", F.lit(1))
    shares = F.array(*[F.get(counts, F.lit(words.index(w))) / total for w in own])
    return F.concat(shares, F.array(F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda x, y: x + y)))


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram from a reference; both sum to 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(shares, F.array(*[F.lit(float(r)) for r in reference]), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def _settled(rows: DataFrame, names: list[str]) -> DataFrame:
    """The same rows, with the columns `names` computed once at this point.

    Spark moves a filter below the projections that make its columns, and would
    build the word arrays anew within the filter, for each of their elements. It
    doesn't move one below an explode.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in names]
    return rows.select(*others, F.explode(F.array(F.struct(*names))).alias("_settled")).select(*others, "_settled.*")


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Learn what each language's texts are like from all documents of MIN_CHARS characters or more that name a language.

    The usual share of a character class is its median over the documents, so junk
    doesn't shift it. Common words come from a frequent-items summary per language,
    whose size does not depend on the input. What reaches the driver is a few dozen
    words and shares per language.
    """
    named = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where((F.col("lang").isNotNull()) & (F.length("text") >= MIN_CHARS)))
    classes = range(len(CHAR_CLASSES) + 2)
    usual = _with_char_shares(named, F.col("text")).groupBy("lang").agg(*[F.percentile_approx(F.get("_chars", F.lit(i)), 0.5, 1000).alias(f"c{i}") for i in classes])
    chars = {r["lang"]: [r[f"c{i}"] / (sum(r[f"c{j}"] for j in classes) or 1) for i in classes] for r in usual.collect()}
    words = named.select("lang", F.explode(F.split("text", WORD_GAP)).alias("w"))
    tops = {r["lang"]: {x["item"]: x["count"] / r["n"] for x in r["top"] if x["item"]} for r in words.groupBy("lang").agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(w, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top")).collect()}
    return References(chars, tops)


def quality_verdicts(docs: DataFrame, references: References, text_col: str = "text") -> DataFrame:
    """Add the measures, the distances and `kept` to `docs`.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    char_distance and word_distance (to the nearest language) and kept, which
    replace columns of the same names. Null texts have no words. Texts of fewer
    than MIN_WORDS words fail by the base rules, so no short histogram is judged;
    without any reference, the base rules decide alone.
    """
    languages = sorted(references.common)
    out = text_measures(docs, text_col)
    if languages:
        common = sorted({w for own in references.common.values() for w in own})
        out = out.withColumn("_common", F.concat(F.lit(" "), F.array_join(F.filter("_words", lambda w: w.isin(common)), "  "), F.lit(" ")))
        out = out.withColumn("_counts", _word_counts(F.col("_common"), common))
        near = []
        for language in languages:
            own = references.common[language]
            shares = _word_shares(F.col("_counts"), common, own)
            near.append(F.struct(_distance(F.col("_chars"), references.chars[language]).alias("c"), _distance(shares, [*own.values(), max(0.0, 1 - sum(own.values()))]).alias("w")))
        out = (out.withColumn("_near", F.array_min(F.transform(F.array(*near), lambda d: F.struct((d["c"] + d["w"]).alias("s"), d["c"].alias("c"), d["w"].alias("w")))))
               .withColumn("char_distance", F.col("_near.c")).withColumn("word_distance", F.col("_near.w")).drop("_common", "_counts", "_near"))
    else:
        out = out.withColumn("char_distance", F.lit(0.0)).withColumn("word_distance", F.lit(0.0))
    chars, words = F.col("char_distance"), F.col("word_distance")
    far_words = F.sqrt(F.lit(FAR_WORDS**2) + CHANCE / F.greatest("n_words", F.lit(1)))
    natural = (chars <= FAR) & (words <= far_words) & (F.least(chars, words) <= OFF)
    return _settled(out.withColumn("kept", ~F.col("base_failed") & natural).drop("_words", "_chars"), MEASURES)

"""Line-first cleaning of documents, with column expressions only.

Rules judge each line; lines that fail are removed, and a document that loses
too much of its text with them is rejected.  Repetition counts of the whole
text are checked first.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A word that ends a sentence, with closing quotes or brackets.
SENTENCE_END = "[.!?…。！？][\"'”’»)\\]]*(?=[\\x20\\x09-\\x0D]|$)"
SHOUT = "!!|\\?\\?|[!?]{3}"
SYMBOL_RUN = "[#*$%&<>|]+"
#: Separators between the entries of a menu or breadcrumb.
MENU_SEPARATOR = "[|»›•·>](?=[\\x20\\x09-\\x0D]|$)"
#: Phrases of notices that sites and projects repeat, in lower case: English, German, French and Spanish.
BOILERPLATE = (
    "all rights reserved", "licensed under the", "terms of service", "terms of use", "privacy policy",
    "cookie policy", "uses cookies", "accept cookies", "enable javascript", "subscribe to our newsletter",
    "sign up for our newsletter", "click here to", "skip to content", "back to top", "lorem ipsum",
    "alle rechte vorbehalten", "allgemeine geschäftsbedingungen", "nutzungsbedingungen", "datenschutzerklärung",
    "verwendet cookies", "cookies akzeptieren", "newsletter abonnieren", "zum inhalt springen", "nach oben",
    "tous droits réservés", "conditions d'utilisation", "mentions légales", "politique de confidentialité",
    "utilise des cookies", "accepter les cookies", "abonnez-vous à", "aller au contenu", "haut de page",
    "todos los derechos reservados", "condiciones de uso", "aviso legal", "política de privacidad",
    "utiliza cookies", "aceptar cookies", "suscríbete a", "saltar al contenido", "volver arriba",
)


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, WHITE), "")


def measured(line: Column) -> Column:
    """A line with what several rules need of it: lower case, and about how many words it has."""
    return F.struct(line.alias("line"), F.lower(line).alias("lowered"), (F.regexp_count(line, F.lit(WHITE)) + 1).alias("n_words"))


def line_is_clean(found: Column) -> Column:
    """Whether a ``measured`` line passes the punctuation, navigation and boilerplate rules.

    - Punctuation: some word ends a sentence, and neither shouting marks nor
      runs of symbols come as often as every fourth word.
    - Navigation: fewer than three menu separators, or fewer than one to every
      fourth word.
    - Boilerplate: none of the ``BOILERPLATE`` phrases.
    """
    line = found["line"]

    def often(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) * 4 >= found["n_words"]

    punctuated = line.rlike(SENTENCE_END) & ~often(SHOUT) & ~often(SYMBOL_RUN)
    menu = (F.regexp_count(line, F.lit(MENU_SEPARATOR)) >= 3) & often(MENU_SEPARATOR)
    notice = reduce(or_, (F.contains(found["lowered"], F.lit(phrase)) for phrase in BOILERPLATE))
    return punctuated & ~menu & ~notice


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """``docs`` with ``clean_text``, its lines that pass the rules, and ``enough_left``.

    ``enough_left`` is false where more than ``max_lost`` of the characters of
    lines with a word went with the failed lines, and where no line has a
    word.  A null text counts as empty.
    """
    own = [c for c in docs.columns if c not in ("clean_text", "enough_left")]

    def length(lines: str) -> Column:
        return F.aggregate(F.transform(lines, F.length), F.lit(0).cast("long"), lambda total, n: total + n)

    return (
        docs.select(*own, F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(WORD)).alias("_lines"))
        .withColumn("_measured", F.transform("_lines", measured))
        .withColumn("_clean", F.filter("_measured", line_is_clean)["line"])
        .select(*own, F.array_join("_clean", "\n").alias("clean_text"),
                ((length("_clean") > 0) & (length("_clean") >= (1 - max_lost) * length("_lines"))).alias("enough_left"))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words within
    five-word windows found twice or more, the first find included).
    """
    text = F.coalesce("text", F.lit(""))
    n_windows = F.size("words") - (WINDOW_WORDS - 1)
    window_hash = F.transform(
        F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get("word_hashes", i + k) for k in range(WINDOW_WORDS))))
    # equal windows are neighbours once sorted; their places then tell which words they cover
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found_twice = F.filter("placed", lambda x, i: (
        F.coalesce(x["hash"] == F.get("placed", i - 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get("placed", i + 1)["hash"], F.lit(False))))
    covered = F.aggregate(
        F.transform("repeats", lambda at, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get("repeats", i + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    own = [c for c in docs.columns if c not in STATISTICS]
    return (
        docs.select(*own, text.alias("_text"))
        .withColumn("words", words(F.col("_text")))
        .withColumn("lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
        .withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", window_hash)
        .withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
        .withColumn("repeats", F.sort_array(F.transform(found_twice, lambda x: x["at"])))
        .select(
            *own,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("_text", WHITE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("_text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )

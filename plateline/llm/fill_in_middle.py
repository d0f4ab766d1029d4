"""Fill-in-the-middle training texts, cut at line borders.

A text's lines are counted first. A pattern made for each row then repeats the
line as often as the two cuts ask for, with possessive quantifiers, so a single
match yields prefix, middle and suffix without any backtracking. All of it is
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
# The same lines, matched without giving characters back.
_UNIT = r"(?:[^\n]*+\n|[^\n]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _drawn(group: int) -> Column:
    """A number from 0 to 2**32 - 1: the ``group``-th eight hexadecimal digits of the row's digest."""
    return F.conv(F.substring("digest", 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50
) -> DataFrame:
    """``(doc_id, n, form, prefix, middle, suffix, output)`` for every row of ``documents(doc_id, text)``.

    ``n`` counts the lines; two of its n + 1 borders, drawn from ``seed`` and
    ``doc_id``, cut the text. Of 100 texts about ``share`` are rearranged, and of
    these ``suffix_first`` put the suffix before the prefix (``spm``), the others
    after it (``psm``). A text that is null, empty or holds one of the markers
    stays as it is (``plain``), with null parts; null is read as empty. Rows are
    independent; those without an id draw as if the id were an empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    counted = rows.select("*", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"))
    marked = F.greatest(*[F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    plain = (F.col("text") == "") | marked | (_drawn(2) % 100 >= share)
    form = F.when(plain, "plain").when(_drawn(3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = counted.select(
        "doc_id", "text", "n", form.alias("form"), *[(_drawn(k) % (F.col("n") + 1)).alias(f"cut{k}") for k in (0, 1)]
    )
    first, second = F.least("cut0", "cut1"), F.greatest("cut0", "cut1")
    pattern = F.format_string(rf"\A({_UNIT}{{%d}}+)({_UNIT}{{%d}}+)((?s:.*+))\z", first, second - first)
    # The text holds no marker, so one between the matched groups takes them apart again.
    parts = F.split(F.regexp_replace("text", F.col("pattern"), F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE, -1)
    cut = drawn.select("doc_id", "text", "n", "form", pattern.alias("pattern")).select(
        "doc_id", "text", "n", "form", F.when(F.col("form") != "plain", parts).alias("parts")
    )
    prefix, middle, suffix = (F.get("parts", F.lit(k)) for k in range(3))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    return cut.select(
        "doc_id", "n", "form", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"), output.alias("output")
    )


def restored_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)

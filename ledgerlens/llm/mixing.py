"""Mix sources to target weights: rake token weights, then sample documents by their cell's probability.

Documents fall into cells of source, language and topic. Iterative proportional fitting scales the
cells' token weights to one set of target shares after the other until all hold. The sample has a
stated share of all tokens. What is too rare for its target is taken whole and the rest makes up for
it, so no document is needed twice and rare cells don't shrink the sample. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

MARGINS = ("source", "lang", "topic")
# A topic and the phrases that show it; the first topic that fits counts.
TOPICS = (("legal", ("icensed under", "rights reserved", "Copyright")), ("table", (" | ",)), ("contact", ("@",)), ("web", ("http",)))
UNKNOWN = "unknown"


def topic_of(text: str = "text") -> Column:
    topic = F.lit("prose")
    for name, phrases in reversed(TOPICS):
        found = F.lit(False)
        for phrase in phrases:
            found = found | F.contains(F.col(f"`{text}`"), F.lit(phrase))
        topic = F.when(found, name).otherwise(topic)
    return topic


def n_words(text: str = "text") -> Column:
    """Spaces and line ends, plus one: the words of a text written with single spaces."""
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return F.when(t == "", 0).otherwise(F.length(t) - F.length(F.translate(t, " \n", "")) + 1).cast("double")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of one margin: the present shares raised to ``power``, which lifts the small ones."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    return sums.select(margin, (F.col("raised") / F.sum("raised").over(Window.partitionBy())).alias("target"))


def fitted(table: DataFrame, by: list[str], want: Column, most: float) -> DataFrame:
    """``table`` with ``weight`` scaled within each group of ``by``, such that weighted tokens add up to ``want``.

    A row counts with ``most`` at most; the others then get more. Where even that is too little, all rows
    reach ``most``. ``weight`` itself may exceed it, so that later scaling can bring a row back below.
    """
    group = Window.partitionBy(*by)
    lighter = group.orderBy("weight").rowsBetween(Window.unboundedPreceding, 0)
    weight, tokens = F.col("weight"), F.col("tokens")
    table = table.withColumn("_mass", F.sum(weight * tokens).over(lighter)).withColumn("_heavier", F.sum(tokens).over(group) - F.sum(tokens).over(lighter))
    # The factor if exactly the heavier rows are at the limit; of those that keep this row below it, the largest is right.
    factor = F.when(F.col("_mass") > 0, (want - most * F.col("_heavier")) / F.col("_mass"))
    table = table.withColumn("_factor", F.when(factor * weight <= most * (1 + 1e-12), factor))
    full = most / F.min(F.when((weight > 0) & (tokens > 0), weight)).over(group)
    scaled = F.coalesce(weight * F.coalesce(F.max("_factor").over(group), full), F.lit(0.0))
    return table.withColumn("weight", scaled).drop("_mass", "_heavier", "_factor")


def rake(cells: DataFrame, targets: dict[str, DataFrame], most: float, sweeps: int = 24, tolerance: float = 1e-4) -> DataFrame:
    """``cells`` with ``weight`` from 0 to ``most``, such that weighted token shares meet the targets of every margin.

    ``targets`` maps a margin to its ``(margin, target)`` table. Values without a target get no
    weight. Values with too few tokens for their target get ``most``, and the others of the margin share
    what is left in proportion to their targets. Every fourth sweep the largest remaining gap is measured,
    and fitting ends below ``tolerance``. Where targets contradict each other, the last sweep's weights hold.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    for margin, table in targets.items():
        sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").join(table, margin)
        wanted = fitted(sums.withColumn("weight", F.col("target") * total / F.col("tokens")), [], F.lit(total), most)
        wanted = wanted.select(margin, (F.least("weight", F.lit(most)) * F.col("tokens")).alias(f"want_{margin}"))
        cells = cells.join(wanted, margin, "left").fillna(0.0, [f"want_{margin}"])
    cells = stored(cells.withColumn("weight", F.when(F.col("tokens") > 0, 1.0).otherwise(0.0)), "mixing-cells")
    counted = F.least("weight", F.lit(most))
    for sweep in range(1, sweeps + 1):
        gap = F.lit(0.0)
        for margin in targets:
            now = F.sum(counted * F.col("tokens")).over(Window.partitionBy(margin))
            cells = fitted(cells.withColumn(f"gap_{margin}", F.abs(now - F.col(f"want_{margin}"))), [margin], F.col(f"want_{margin}"), most)
            gap = F.greatest(gap, F.col(f"gap_{margin}"))
        if sweep % 4 == 0 or sweep == sweeps:
            cells = stored(cells, "mixing-cells")
            if (cells.agg(F.max(gap)).first()[0] or 0.0) <= tolerance * total:
                break
    return cells.withColumn("weight", counted)


def mixing_plan(documents: DataFrame, power: float = 0.8, text: str = "text", seed: int = 7, share: float = 0.5) -> DataFrame:
    """``documents`` with ``mix_weight``, ``mix_probability`` and ``sampled``.

    The sample has ``share`` of all tokens in expectation, whatever the cells. ``mix_weight`` is a document's
    chance over ``share``: above 1 for what the sample holds more of than the whole.

    Each margin's target shares are its present token shares raised to ``power``. Null sources and
    languages count as one value. Texts without words have no weight and are not sampled; an empty
    table gives an empty result. Sampling depends on the document alone, so a rerun gives the same sample.
    """
    value = {"source": F.coalesce(F.col("source"), F.lit(UNKNOWN)), "lang": F.coalesce(F.col("lang"), F.lit(UNKNOWN)), "topic": topic_of(text)}
    sized = documents.select(*[v.alias(k) for k, v in value.items()], n_words(text).alias("words"))
    cells = stored(sized.groupBy(*MARGINS).agg(F.sum("words").alias("tokens")), "mixing-totals")
    raked = rake(cells, {m: tempered_shares(cells, m, power) for m in MARGINS}, 1 / share)
    plan = stored(raked.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("weight").alias("_weight")), "mixing-plan")
    new = ("mix_weight", "mix_probability", "sampled")
    old = [F.col(f"`{c}`") for c in documents.columns if c not in new]
    joined = documents.select(*old, *[v.alias(f"_{k}") for k, v in value.items()]).join(plan, [f"_{m}" for m in MARGINS], "left")
    draw = F.pmod(F.xxhash64("doc_id", F.col(f"`{text}`"), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    probability = F.when(n_words(text) > 0, F.least(F.coalesce(F.col("_weight"), F.lit(0.0)) * share, F.lit(1.0))).otherwise(0.0)
    return joined.select(*old, F.col("_weight").alias("mix_weight"), probability.alias("mix_probability"), (draw < probability).alias("sampled"))

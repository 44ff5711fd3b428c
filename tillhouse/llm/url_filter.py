"""Filter web addresses by rules and, where no rule fits, by two character language models.

One model learns the addresses that rules allow, the other those that rules block. Each predicts a
character from up to three before it: a context seen often decides almost alone, a rare one leaves
most of the weight to the next shorter one (Witten-Bell smoothing), and one never seen leaves all. An
address is blocked if, averaged over its characters, the model of blocked ones explains it better by
more than a margin: the one that separates best a fifth of the ruled addresses, kept from the models.

All of it is built-in functions. Addresses shrink to 31 symbols, so there are at most 32,768 contexts:
the table of both models has one row for each and is broadcast, however many addresses there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillhouse.llm.storage import stored

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = LETTERS + "0./~*"  # 0 is any digit, ~ any other mark of ASCII, * any other character
START = "^"  # fills the context of the first characters
CONTEXT = 3
HELD_OUT = 5  # one ruled address in so many sets the margin
STEPS, WIDEST = 100, 10  # margins are hundredths up to 10


@dataclass(frozen=True)
class Rule:
    """``host/path`` fits the host and its subdomains where the path starts with ``/path``."""
    text: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, start = self.text.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


RULES = (Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False), Rule("com/fr/", True),
         Rule("com/de/", False))


def with_rule(pages: DataFrame, id_col: str, url_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``id``, ``host``, ``path``, the longest ``rule`` that fits and whether it has the address ``allowed``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url_col, r"(?s)\A.*?://" + pattern, 1), F.lit(""))

    parts = pages.select(F.col(id_col).alias("id"), F.translate(part("([^/?#]*)"), LETTERS.upper(), LETTERS).alias("host"),
                         part("[^/?#]*([^?#]*)").alias("path"))
    longest_first = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: -len(r.text))]
    return parts.select("*", F.coalesce(F.lit(None).cast("string"), *[F.when(fits, r.text) for r, fits in longest_first]).alias("rule"),
                        F.coalesce(F.lit(None).cast("boolean"), *[F.when(fits, r.allow) for r, fits in longest_first]).alias("allowed"))


def grams() -> Column:
    """Every character of host and path, as symbols, behind the three before it."""
    text = F.translate(F.lower(F.concat("host", "path")), "123456789", "0" * 9)
    text = F.regexp_replace(F.regexp_replace(text, r"[\x00-\x7F&&[^a-z0./]]", "~"), r"[^\x00-\x7F]", "*")
    return F.regexp_extract_all(F.concat(F.lit(START * CONTEXT), text), F.lit(f"(?=(.{{{CONTEXT + 1}}}))"), F.lit(1))


def _models(counts: DataFrame, length: int) -> DataFrame:
    """For every context of ``length`` that occurs and every symbol, the probability that it follows where
    addresses are allowed (``p_allowed``) and where they are blocked (``p_blocked``)."""
    classes = ("allowed", "blocked")
    seen = (counts.groupBy(F.substring("gram", CONTEXT + 1 - length, length).alias("context"), F.right("gram", F.lit(1)).alias("symbol"))
            .agg(*[F.sum(c).alias(c) for c in classes]))
    contexts = seen.groupBy("context").agg(*[F.sum(c).alias(f"n_{c}") for c in classes],
                                           *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes])
    found = (contexts.select("*", F.explode(F.array(*map(F.lit, SYMBOLS))).alias("symbol"))
             .join(seen, ["context", "symbol"], "left").fillna(0, classes))
    if length:
        shorter = _models(counts, length - 1).withColumnRenamed("context", "rest")
        found = found.withColumn("rest", F.substring("context", 2, length - 1)).join(shorter, ["rest", "symbol"])
    else:
        found = found.select("*", *[F.lit(1 / len(SYMBOLS)).alias(f"p_{c}") for c in classes])

    def smoothed(c: str) -> Column:
        n, kinds, p = F.col(f"n_{c}"), F.col(f"kinds_{c}"), F.col(f"p_{c}")
        return F.when(n > 0, (F.col(c) + kinds * p) / (n + kinds)).otherwise(p).alias(f"p_{c}")

    return found.select("context", "symbol", *map(smoothed, classes))


def train(ruled: DataFrame) -> DataFrame:
    """From ``host``, ``path`` and ``allowed``: for every possible ``context``, by symbol, how much likelier
    (as a logarithm) the symbol is after it in blocked addresses than in allowed ones."""
    counts = stored(ruled.select("allowed", F.explode(grams()).alias("gram")).groupBy("gram")
                    .agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")), "url-grams")
    table = counts.sparkSession.range(1).select(F.lit("").alias("context"))
    for _ in range(CONTEXT):
        longer = F.transform(F.array(*map(F.lit, SYMBOLS + START)), lambda symbol: F.concat("context", symbol))
        table = table.select(F.explode(longer).alias("context"))
    for length in range(CONTEXT + 1):
        entry = F.struct(F.instr(F.lit(SYMBOLS), F.col("symbol")).alias("place"), F.log(F.col("p_blocked") / F.col("p_allowed")).alias("x"))
        known = _models(counts, length).groupBy("context").agg(F.sort_array(F.collect_list(entry))["x"].alias(f"by_{length}"))
        table = table.join(known.withColumnRenamed("context", "end"), F.right("context", F.lit(length)) == F.col("end"), "left").drop("end")
    longest_first = [F.col(f"by_{length}") for length in range(CONTEXT, -1, -1)]
    return stored(table.select("context", F.coalesce(*longest_first).alias("ratios")), "url-models")


def scored(addresses: DataFrame, models: DataFrame) -> DataFrame:
    """``addresses`` without repeated rows, and ``difference``: how much better, by character, the model of
    blocked ones explains each. Without host and path, or with untrained models, it is 0."""
    ratio = F.get("ratios", F.instr(F.lit(SYMBOLS), F.right("gram", F.lit(1))) - 1)
    return (addresses.select("*", F.explode_outer(grams()).alias("gram"))
            .join(F.broadcast(models), F.left("gram", F.lit(CONTEXT)) == F.col("context"), "left")
            .groupBy(*addresses.columns).agg(F.coalesce(F.avg(ratio), F.lit(0.0)).alias("difference")))


def margin(ruled: DataFrame, models: DataFrame) -> float:
    """The difference above which addresses are best blocked: it makes the share of blocked ones above it
    and that of allowed ones not above it largest together. Without either kind it is 0."""
    step = F.ceil(F.least(F.greatest(F.col("difference"), F.lit(-WIDEST)), F.lit(WIDEST)) * STEPS)
    by_step = (scored(ruled, models).groupBy(step.alias("step"))
               .agg(F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b")))
    up_to, everything = Window.orderBy("step"), Window.partitionBy()  # a few thousand rows at most
    gain = F.sum("a").over(up_to) / F.sum("a").over(everything) - F.sum("b").over(up_to) / F.sum("b").over(everything)
    middle = (F.col("step") + F.lead("step", 1).over(up_to)) / (2 * STEPS)  # of the gap above this step
    gains = by_step.select(gain.alias("gain"), middle.alias("middle")).dropna()
    return gains.agg(F.max_by("middle", F.struct("gain", -F.abs("middle")))).first()[0] or 0.0


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """For every address ``id_col``, ``host``, ``path``, the ``rule`` that decides it or null, the
    ``verdict`` (``allow`` or ``block``) and the ``difference`` behind it, null where a rule decides.

    Null addresses and those without ``://`` have an empty host and path, fit no rule and are judged
    by a difference of 0. Rows without a rule that are alike in id, host and path give one row. If no
    rule fits any address, all are allowed.
    """
    found = with_rule(pages, id_col, url_col, rules)
    ruled = found.where(F.col("rule").isNotNull()).select("host", "path", "allowed")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    models = train(ruled.where(~held_out))
    limit = margin(ruled.where(held_out), models)
    by_rule = found.where(F.col("rule").isNotNull()).withColumn("difference", F.lit(None).cast("double"))
    by_model = scored(found.where(F.col("rule").isNull()).drop("allowed"), models).withColumn("allowed", F.col("difference") <= limit)
    return by_rule.unionByName(by_model).select(F.col("id").alias(id_col), "host", "path", "rule",
                                                F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), "difference")

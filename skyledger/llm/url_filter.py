"""URL filtering with explicit rules, falling back to rules mined from labelled examples.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those that rarely match
allowed URLs become rules. Matching uses an inverted index: each rule is keyed by its rarest token,
so a URL is only checked against rules that could match it.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from skyledger.operators.reshape import repeat_rows
from skyledger.operators.skew import get_shuffle_partitions, skew_aware_join
from skyledger.storage.folders import materialize, short_lived_scratch

ALLOW, BLOCK = "allow", "block"

MAX_BROADCAST_RULES = 100_000


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    It must occur in at least a ``min_support`` fraction of the blocked examples and in at least
    ``min_examples`` of them, and at least a ``min_confidence`` fraction of the examples containing
    it must be blocked. FP-growth enumerates every subset of shared tokens, so its input is limited
    to the ``telling_tokens`` most predictive tokens of each blocked example. Longer examples are
    also mined level-wise, so this limit does not affect the result.
    """

    min_support: float = 0.01
    min_examples: int = 5
    min_confidence: float = 0.95
    telling_tokens: int = 8

    def __post_init__(self):
        if not 0 < self.min_support <= 1:
            raise ValueError("min_support must be above 0 and at most 1")


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is empty if there is no ``://``.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query words, sorted and prefixed like ``path:casino``."""

    def tokenize(prefix: str, text: Column) -> Column:
        words = regexp_extract_all(_ascii_lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\??([^#]*)", 1)
    parts = [
        tokenize("host", extract_host(url)),
        tokenize("path", extract_path(url)),
        tokenize("query", query),
    ]
    return sort_array(array_distinct(concat(*parts)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    examples: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Allow or block the ``url`` of every page.

    The longest matching rule in ``rules`` applies, with block winning ties. Any other URL is
    blocked if it matches a mined rule. Rules are mined from ``examples`` (``url``, ``blocked``) or,
    if omitted, from all URLs that match an explicit rule. For each input row, returns ``page_id``,
    ``url``, ``host``, ``path``, the explicit ``rule`` or null, the ``verdict``, and the
    highest-confidence ``mined_rule`` if one determined the verdict.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. URLs are never
    truncated. Null and duplicate ids pass through. Other columns are ignored, and empty input gives
    an empty result.
    """
    distinct_pages = pages.groupBy("page_id", "url").agg(count("*").alias("times"))
    url = col("url")
    parsed = distinct_pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    with_explicit = materialize(_apply_explicit_rules(parsed, rules))
    if examples is None:
        examples = with_explicit.select(
            "url", (col("listed.verdict") == BLOCK).alias("blocked")
        )
    mined_rules = mine_rules(examples, config)

    matched = _match(
        with_explicit.withColumn("tokens", when(isnull("listed"), tokenize_url(url))),
        mined_rules,
    )
    precedence = when(isnotnull("items"), struct("confidence", "support", "items"))
    classified = matched.groupBy(*with_explicit.columns).agg(
        F.max(precedence).alias("mined")
    )
    mined_verdict = when(isnull("mined"), ALLOW).otherwise(BLOCK)
    return repeat_rows(classified, "times").select(
        "page_id",
        "url",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", mined_verdict).alias("verdict"),
        col("mined.items").alias("mined_rule"),
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine block rules from all examples (``url``, ``blocked``) with a non-null label.

    Each rule has its ``items``, the ``token`` it is indexed by, its ``support`` in blocked examples
    and its ``confidence``. A rule is pruned if it is a superset of another, or if its confidence
    does not exceed the overall block rate. All other rules are found, regardless of URL length.
    """
    labelled = examples.where(isnotnull("blocked"))
    labelled = labelled.select(tokenize_url(col("url")).alias("tokens"), "blocked")
    agg_exprs = [count_if("blocked").alias("blocked"), count("*").alias("seen")]
    with short_lived_scratch() as keep:
        baskets = materialize(labelled.groupBy("tokens").agg(*agg_exprs))
        num_blocked, num_examples = (
            baskets.agg(F.sum("blocked"), F.sum("seen")).fillna(1).first()
        )
        min_count = max(config.min_support * num_blocked, config.min_examples)
        confidence = col("support") / col("uses")
        is_frequent = col("support") >= min_count
        is_confident = (confidence > num_blocked / num_examples) & (
            confidence >= config.min_confidence
        )

        token_counts = _count_support(
            baskets.withColumn("token", explode("tokens")), "token"
        )
        # A token that occurs in every example cannot be part of a minimal rule.
        frequent_tokens = materialize(
            token_counts.where(is_frequent & (col("uses") < num_examples))
        )
        ranked = materialize(
            _rank_tokens(baskets, frequent_tokens.withColumn("decides", is_confident))
        )
        itemsets = _fp_growth(
            ranked,
            frequent_tokens,
            min_count / max(num_blocked, 1),
            config.telling_tokens,
        )
        candidates = _count_support(
            _join_matching_rules(baskets, itemsets), "token", "items"
        )
        long_baskets = ranked.where(size("ranked") > config.telling_tokens)
        if num_blocked < num_examples and not long_baskets.isEmpty():
            levels = _mine_levelwise(
                long_baskets, baskets, frequent_tokens, is_frequent, is_confident
            )
            candidates = reduce(DataFrame.unionByName, levels, candidates)

        rules = candidates.where(is_frequent & is_confident).withColumn(
            "confidence", confidence
        )
        rules = rules.groupBy("items", "support", "confidence").agg(
            F.min("token").alias("token")
        )
        rules = materialize(rules)
        subset_pairs = _join_matching_rules(
            rules.select(col("items").alias("tokens")), rules
        )
        redundant = subset_pairs.where("items <> tokens").select(
            col("tokens").alias("items")
        )
        return keep(rules.join(redundant, "items", "left_anti"))


def _count_support(baskets: DataFrame, *keys: str) -> DataFrame:
    """Count the blocked examples (``support``) and all examples (``uses``) per key."""
    agg_exprs = [F.sum("blocked").alias("support"), F.sum("seen").alias("uses")]
    return baskets.groupBy(*keys).agg(*agg_exprs)


def _rank_tokens(baskets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each blocked basket's frequent tokens into ``ranked``, highest confidence first."""
    # Key each basket by its hash to avoid shuffling a long basket once per token.
    keyed = baskets.where("blocked > 0").withColumn(
        "basket", md5(concat_ws(" ", "tokens"))
    )
    postings = keyed.select("basket", "blocked", explode("tokens").alias("token"))
    entry = struct((-col("support") / col("uses")).alias("doubt"), "token", "decides")
    by_basket = skew_aware_join(postings, frequent_tokens, ["token"]).groupBy(
        "basket", "blocked"
    )
    return by_basket.agg(sort_array(collect_list(entry)).alias("ranked"))


def _fp_growth(
    ranked: DataFrame, frequent_tokens: DataFrame, min_support: float, max_tokens: int
) -> DataFrame:
    """Mine frequent itemsets from top-ranked tokens, as sorted ``items`` and their rarest token."""
    truncated = ranked.select(
        "blocked", F.slice("ranked.token", 1, max_tokens).alias("items")
    )
    # FP-growth rounds the support up to a count; keep float error from making it one too high.
    min_support = min(min_support * (1 - 1e-12), 1.0)
    estimator = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(ranked)
    )
    itemsets = estimator.fit(repeat_rows(truncated, "blocked")).freqItemsets

    itemset_tokens = itemsets.select(sort_array("items").alias("items"))
    itemset_tokens = itemset_tokens.withColumn("token", explode("items")).join(
        frequent_tokens, "token"
    )
    return materialize(itemset_tokens.groupBy("items").agg(_rarest_token()))


def _mine_levelwise(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Mine the baskets truncated for FP-growth, yielding itemsets one token longer on each pass.

    A minimal rule contains no other rule and matches fewer examples than any of its proper subsets.
    Only itemsets that meet both conditions are extended, which avoids enumerating every subset of
    the tokens that many URLs share.
    """
    low_confidence_tokens = F.filter("ranked", lambda entry: ~entry.decides)["token"]
    long_baskets = materialize(
        long_baskets.select(low_confidence_tokens.alias("tokens")).distinct()
    )
    level = frequent_tokens.withColumn("items", array("token"))
    while not level.isEmpty():
        yield level
        subsets = _join_matching_rules(long_baskets, level.where(~is_confident))
        subsets = subsets.withColumn("added", explode(array_except("tokens", "items")))
        extended = sort_array(array_append("items", col("added"))).alias("items")
        by_itemset = (
            subsets.select(extended, "added", "token", "uses")
            .distinct()
            .groupBy("items")
        )
        agg_exprs = [
            count("*").alias("parts"),
            F.min("uses").alias("part_uses"),
            _rarest_token(),
        ]
        candidates = materialize(
            by_itemset.agg(*agg_exprs).where(col("parts") == size("items"))
        )
        counts = _count_support(
            _join_matching_rules(baskets, candidates), "token", "items", "part_uses"
        )
        level = materialize(
            counts.where(is_frequent).where("uses < part_uses").drop("part_uses")
        )


def _rarest_token() -> Column:
    return min_by("token", struct("uses", "token")).alias("token")


def _join_matching_rules(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every matching index entry, dropping unmatched rows."""
    return _match(rows, index).where(isnotnull("items"))


def _match(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each row's ``tokens`` in the index. ``items`` is null where a rule does not match."""
    postings = rows.withColumn("token", explode_outer("tokens"))
    if index.count() <= MAX_BROADCAST_RULES:
        joined = postings.join(broadcast(index), "token", "left")
    else:
        joined = skew_aware_join(postings, index, ["token"], "left")
    is_match = forall("items", lambda item: array_contains("tokens", item))
    return joined.withColumn("items", when(is_match, col("items")))


def _apply_explicit_rules(parsed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``listed``: the text and verdict of the highest-precedence matching rule, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}")
    schema = "verdict string, domain string, start string"
    rules_df = parsed.sparkSession.createDataFrame(list(map(tuple, rules)), schema)
    rules_df = rules_df.withColumn("domain", _ascii_lower(col("domain")))
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    domains = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    candidates = parsed.withColumn("domain", explode(array(*domains)))
    candidates = candidates.join(broadcast(rules_df), "domain", "left")
    text = concat("domain", "start")
    precedence = struct(length(text).alias("length"), "verdict", text.alias("rule"))
    matching_rule = when(startswith("path", "start"), precedence)
    return candidates.groupBy(*parsed.columns).agg(F.max(matching_rule).alias("listed"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Classify URLs with explicit rules and logistic regression, using only built-in functions.

The model's features are the hashed character n-grams of host and path. It is trained with MLlib,
and scoring is a single per-row expression that needs neither a join nor a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import nested_literal, let, pack_columns, unpack_columns
from tallydesk.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_INTERCEPT = 0


@dataclass(frozen=True)
class Rule:
    """Allow or block rule for a lowercase host and its subdomains, matched by ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` caps the hash-based sample; ``buckets`` caps model size."""

    max_rows: int = 100_000
    buckets: int = 1 << 14
    ridge: float = 1e-3
    max_steps: int = 100
    tolerance: float = 1e-4


def host_of(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def ngram_hashes(host: Column, path: Column) -> Column:
    """Return a 32-bit hash of every n-gram. N-grams at the end of host or path are truncated."""

    def hash_ngrams(part: str, characters: Column) -> Column:
        def hash_at_index(_: Column, index: Column) -> Column:
            grams = (F.slice(characters, index + 1, size) for size in NGRAM_SIZES)
            return F.array(*(F.hash(F.lit(part), gram) for gram in grams))

        return F.flatten(F.transform(characters, hash_at_index))

    def hash_url_part(part: str, text: Column) -> Column:
        return let(
            F.split(F.concat(F.lit("^"), text), ""),
            lambda chars: hash_ngrams(part, chars),
        )

    return F.concat(hash_url_part("host", host), hash_url_part("path", path))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: the intercept, followed by one coefficient per bucket."""

    weights: tuple[float, ...]

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        coefficients = nested_literal(list(self.weights[1:]), "array<double>")

        def normalized_dot(indices: Column) -> Column:
            total = F.aggregate(
                indices, F.lit(0.0), lambda acc, bucket: acc + coefficients[bucket]
            )
            return total / F.sqrt(F.size(indices))

        # Match the buckets that HashingTF assigns to integer terms.
        num_buckets = len(self.weights) - 1
        buckets = F.transform(
            ngram_hashes(host, path), lambda gram: F.pmod(F.hash(gram), num_buckets)
        )
        logit = self.weights[_INTERCEPT] + let(
            F.array_distinct(buckets), normalized_dot
        )
        return 1 / (1 + F.exp(-logit))


def fit(labelled: DataFrame, config: TrainingConfig = TrainingConfig()) -> UrlModel:
    """Train on ``url`` and boolean ``blocked`` columns, warning if the iteration limit is reached.

    Features are L2-normalized so that long URLs do not get extreme scores. Rows with a null in
    either column are dropped, and the rest are deduplicated. With no training rows, the model
    always predicts 0.5.
    """
    sampled = (
        labelled.select("url", F.col("blocked").cast("long"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "blocked")
        .limit(config.max_rows)
        .select("blocked", ngram_hashes(host_of("url"), path_of("url")))
    )
    # Add one featureless example per class so the fit is defined even if a class is missing.
    placeholders = labelled.sparkSession.range(2, numPartitions=1).select(
        "id", F.array()
    )
    examples = materialize(sampled.union(placeholders).toDF("label", "grams"))
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="tf", numFeatures=config.buckets, binary=True
    )
    normalizer = Normalizer(inputCol="tf", outputCol="features")
    model = LogisticRegression(
        regParam=config.ridge,
        maxIter=config.max_steps,
        tol=config.tolerance,
        standardization=False,
    ).fit(normalizer.transform(hashing_tf.transform(examples)))
    if model.summary.totalIterations >= config.max_steps:
        logging.getLogger(__name__).warning(
            "no convergence in %d steps", config.max_steps
        )
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    return UrlModel(tuple(round(weight, 6) for weight in weights))


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    rule_array = nested_literal(
        list(map(vars, ranked)),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return F.try_element_at(F.filter(rule_array, matches_url), F.lit(-1))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` for every row's ``url``.

    The longest matching rule applies; ties prefer the longer host, then block over allow. Every URL
    is checked against every rule, so ``rules`` should be a small, manually maintained list. If no
    rule matches, a URL is blocked when its probability exceeds 0.5. A null or malformed URL is
    scored as an empty host and path. Rows are scored independently, and existing columns with the
    five output names are overwritten. URLs are never truncated, and empty input returns no rows.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    scored = pack_columns(pages, host=host_of("url"), path=path_of("url")).withColumns(
        {
            "rule": _longest_matching_rule(rules, host, path),
            "chance": model.block_chance(host, path),
        }
    )
    return unpack_columns(
        scored,
        host=host,
        path=path,
        rule=F.concat(rule["host"], rule["path"]),
        verdict=F.coalesce(
            rule["verdict"], F.when(F.col("chance") > 0.5, BLOCK).otherwise(ALLOW)
        ),
        block_chance=F.col("chance"),
    )

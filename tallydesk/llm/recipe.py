"""Configuration shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tallydesk.llm.mixing import MixtureConfig

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tallydesk.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

_SOURCE_IDS_BY_DOMAIN = {
    "web": range(10),
    "books": range(10, 14),
    "news": range(14, 18),
    "science": (18, 19),
}

MIXTURE = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, ids in _SOURCE_IDS_BY_DOMAIN.items()
        for source_id in ids
    },
    other_domain="web",
    weights={"web": 45, "books": 25, "news": 15, "science": 15}
    | {"*/en": 50, "*/de": 17, "*/fr": 17, "*/es": 16},
    max_epochs=2,
)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, or an insecure default if unset."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is unset; anyone can undo the pseudonyms", PSEUDONYM_KEY_CONF
    )
    return INSECURE_DEFAULT_KEY

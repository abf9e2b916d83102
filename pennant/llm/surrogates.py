"""Pseudonymize personal data (PII) with keyed, format-preserving surrogates. No Python runs on the executors.

A surrogate preserves the original's kind, script and format, and the gender of a name. Each entity maps to the
same surrogate across the corpus regardless of formatting, and distinct entities never share a surrogate.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pennant.llm.entities import (
    GIVEN_NAME,
    dispatch_by_kind,
    classify_mention,
    build_mention_pattern,
)
from pennant.llm.names import GIVEN_NAMES
from pennant.llm.workspace import Workspace

_PROPOSALS_PER_ROUND = 4
_ROUNDS_PER_LENGTH = 2
_MAX_ROUNDS = 24


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add or overwrite `n_entities` with the replacement count.

    Detects emails, phone, card, bank account and social security numbers, IP addresses, access secrets and
    personal names. Texts without mentions, including null and empty ones, are unchanged. All rows and columns
    are preserved; ids may be null or duplicated.

    The output depends on the key and the corpus, but not on partitioning. Anyone with the key can test guesses
    of the original values, and the key is recoverable from the query plan, so keep plans and event logs private.
    """
    workspace = Workspace(docs.sparkSession, "surrogates")
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")
    matches = regexp_extract_all("text", build_mention_pattern(col("text")), 0)
    mentions = docs.select(
        join_key, posexplode(matches).alias("place", "mention")
    ).distinct()
    mentions = mentions.withColumn("kind", classify_mention(col("mention")))
    canonical_value = dispatch_by_kind(lambda kind: kind.canonical(col("mention")))
    mentions = workspace.keep("mentions", mentions.withColumn("value", canonical_value))

    surrogates, table_names = _assign_surrogates(
        mentions.select("kind", "value").distinct(), key, workspace
    )
    formatted = dispatch_by_kind(
        lambda kind: kind.write(col("surrogate"), col("mention"))
    ).alias("written")
    # A hot key matches a single surrogate row in this join, and Spark splits the skewed partition.
    mention_surrogates = mentions.join(surrogates, ["kind", "value"]).select(
        "doc", struct("place", formatted).alias("at")
    )
    ordered_surrogates = (
        sort_array(collect_list("at")).getField("written").alias("surrogates")
    )
    replacements = workspace.keep(
        "replacements", mention_surrogates.groupBy("doc").agg(ordered_surrogates)
    )
    workspace.release("mentions", *table_names)

    # Avoid a broadcast join: the replacements grow with the corpus, and their compressed size is a poor estimate.
    joined = docs.select(join_key, struct("*").alias("row")).join(
        replacements.hint("merge"), "doc", "left"
    )
    text = col("row.text")
    segments = zip_with(
        split(text, build_mention_pattern(text)),
        "surrogates",
        lambda a, b: concat_ws("", a, b),
    )
    rewritten = when(isnull("surrogates"), text).otherwise(array_join(segments, ""))
    num_entities = coalesce(array_size("surrogates"), lit(0))
    row = col("row").withField("text", rewritten).withField("n_entities", num_entities)
    return joined.select(row.alias("row")).select("row.*")


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _assign_surrogates(
    entities: DataFrame, key: bytes, workspace: Workspace
) -> tuple[DataFrame, list[str]]:
    """Assign a `surrogate` to each (kind, value) and return the mapping with its workspace table names.

    Each round generates several candidates per unassigned value. A candidate is rejected if it is a real value in
    the corpus or is already assigned; collisions go to the lowest (attempt, value). Later rounds generate longer
    candidates in case a format's value space is exhausted.
    """
    is_given_name = col("kind") == GIVEN_NAME.name
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = entities.toDF("kind", "surrogate")
    table_names = []
    for round_number in range(_MAX_ROUNDS):
        available = _propose_surrogates(pending, key, round_number).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        deduplicated = available.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "value")).alias("winner")
        )
        first_candidate = min_by("surrogate", "winner.attempt").alias("surrogate")
        table_names.append(f"round-{round_number}")
        assigned.append(
            workspace.keep(
                table_names[-1],
                deduplicated.groupBy("kind", "winner.value").agg(first_candidate),
            )
        )
        pending = pending.join(assigned[-1], ["kind", "value"], "left_anti")
        if not pending.count():
            return reduce(DataFrame.unionByName, assigned), table_names
        reserved = reserved.unionByName(assigned[-1].drop("value"))
    workspace.release("mentions", *table_names)
    raise ValueError(
        "The corpus holds so many values of one kind that no distinct surrogates are left."
    )


def _propose_surrogates(pending: DataFrame, key: bytes, round_number: int) -> DataFrame:
    first_attempt = round_number * _PROPOSALS_PER_ROUND
    attempts = sequence(
        lit(first_attempt), lit(first_attempt + _PROPOSALS_PER_ROUND - 1)
    )
    seeded = pending.withColumn("attempt", explode(attempts))
    seeded = seeded.withColumn(
        "seed", hmac_sha256(key, concat_ws("\n", "kind", "attempt", "value"))
    )
    extra_length = round_number // _ROUNDS_PER_LENGTH
    candidate_expr = dispatch_by_kind(
        lambda kind: kind.invent(col("value"), col("seed"), extra_length)
    )
    # Wrap in explode() so that Spark doesn't inline the whole expression into the filter below for every kind.
    candidates = seeded.withColumn("surrogate", explode(array(candidate_expr))).drop(
        "seed"
    )

    surrogate = col("surrogate")
    is_canonical = dispatch_by_kind(lambda kind: kind.canonical(surrogate)) == surrogate
    return candidates.filter(
        is_canonical & ~surrogate.rlike(f"(?iu)^(?:{GIVEN_NAME.shape})$")
    )


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next name of the same script and gender, in a cycle ordered by HMAC."""
    originals, successors = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        originals += cycle
        successors += cycle[1:] + cycle[:1]
    return str_to_map(lit(",".join(map(":".join, zip(originals, successors)))))

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, floor, length, spark_partition_id

from slackwater.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from slackwater.llm.skew import salted_lookup
from tests.llm.corpus import documents, id_sort_key, edge_case_rows

CONFLICTING_COLUMNS = (
    "digest",
    "content",
    "salt",
    "_salt",
    "row_key",
    "kept",
    "keeper",
)


def remove_whitespace(text):
    return re.sub("[ \t-\r]", "", text or "")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[remove_whitespace(text)].append((doc_id, text or ""))
    for members in groups.values():
        canonical_row = min(
            members, key=lambda row: (-len(row[1]), id_sort_key(row[0]))
        )
        for row in members:
            yield row[0], canonical_row[0], len(members), row == canonical_row


def copies():
    rng = random.Random(2)
    texts = (
        "".join(rng.choices("abé \n\t\v ", k=rng.randint(0, 5))) for _ in range(400)
    )
    return edge_case_rows() + list(enumerate(texts, 100))


def test_duplicate_groups_match_brute_force(spark):
    result = find_exact_duplicates(
        documents(spark, copies(), extra=CONFLICTING_COLUMNS)
    ).collect()
    assert Counter(row[:4] for row in result) == Counter(brute_force(copies()))
    digests = {
        (i, hashlib.sha256(remove_whitespace(text).encode()).hexdigest())
        for i, text in copies()
    }
    assert {(row.doc_id, row.digest) for row in result} == digests


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        documents(spark, copies()), digest=lambda text: length(text) % 2
    )
    assert Counter(row[:4] for row in result_df.collect()) == Counter(
        brute_force(copies())
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, copies(), extra=CONFLICTING_COLUMNS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    normalized_texts = {remove_whitespace(text) for _, text in copies()}
    assert sorted(remove_whitespace(row.text) for row in rows) == sorted(
        normalized_texts
    )
    assert {row.doc_id for row in rows} == {
        canonical_id for _, canonical_id, _, _ in brute_force(copies())
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(4000).withColumn("key", floor(col("id") / 3990))
    lookup_df = session.range(2).toDF("key")
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], spread_by="id")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3

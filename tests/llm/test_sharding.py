"""Tests for shard balance, contiguous slot numbering and co-location of linked documents."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from skyledger.llm import jobs
from skyledger.llm.sharding import assign_shards
from tests.llm import corpus
from tests.support import assert_same_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def shards_by_group(rows, key_func):
    shard_counts = defaultdict(Counter)
    for row in rows:
        shard_counts[key_func(row)][row.shard] += 1
    return shard_counts


def test_job_colocates_duplicate_texts(spark, data_dirs):
    texts = dict(
        corpus.read_input_rows(data_dirs["medium"], "documents", "doc_id", "text")
    )
    rows = jobs.document_shards(spark, data_dirs["medium"]).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert all(
        len(shard_counts) == 1
        for shard_counts in shards_by_group(
            rows, lambda row: texts[row.doc_id]
        ).values()
    )
    expected_metadata = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected_metadata)


def test_splits_only_groups_larger_than_a_shard(spark):
    rows = [
        (i, "hot" if i % 3 == 0 else f"t{i % 20 if i < 100 else i}") for i in range(600)
    ]
    assignments = assign_shards(
        corpus.make_documents(spark, rows), 8, details=col("text")
    ).collect()
    assert_balanced_and_contiguous(assignments, 8)
    groups = shards_by_group(assignments, lambda row: row.details)
    assert max(groups.pop("hot").values()) >= 55
    assert all(len(shard_counts) == 1 for shard_counts in groups.values())


def test_cuts_fewer_edges_than_random_assignment(spark):
    rng = random.Random(0)
    communities = [range(start, start + 50) for start in range(0, 200, 50)]
    edges = [
        (a, b)
        for members in communities
        for a in members
        for b in rng.sample(members, 4)
    ]
    docs = corpus.make_documents(spark, [(i, str(i)) for i in range(200)])
    edges_df = corpus.table(
        spark, [*edges, (1, None), (1, 999), edges[0]], "here long, there long"
    )
    assignments = assign_shards(docs, 4, edges_df, tolerance=0.02).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # Random assignment cuts 75% of edges. Local search may not recover the planted communities.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.5 * len(edges)


def test_edge_case_rows_are_sharded_deterministically(odd_docs):
    assignments = assign_shards(odd_docs, 3).collect()
    assert_balanced_and_contiguous(assignments, 3)
    assert Counter(row.doc_id for row in assignments) == Counter(
        row[0] for row in corpus.edge_case_rows()
    )
    assert_same_rows(assign_shards(odd_docs.repartition(2), 3), assignments)


def test_empty_input_and_fewer_rows_than_shards(spark, no_docs):
    assert assign_shards(no_docs, 4).isEmpty()
    assert_same_rows(
        assign_shards(corpus.make_documents(spark, [(7, "a")]), 4), [(7, 0, 0)]
    )

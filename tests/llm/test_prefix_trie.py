"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import sha256
from tickmart.llm import queries, radix_tree
from tickmart.llm.legs import split_into_chunks
from tickmart.llm.prefix_trie import build_trie
from tickmart.sources.scratch import stage

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_prefixes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    bytes_saved = defaultdict(int)
    for prefix in filter(None, ids_by_prefix):
        child_counts[prefix[:-1]] += 1
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            bytes_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return [
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            *(counts[prefix] for counts in (child_counts, leaf_counts, bytes_saved)),
            sha256(
                ",".join(str(n) for n in ids if len(conversations[n]) == len(prefix))
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    ]


@pytest.mark.parametrize(
    ("turns_per_tree", "turns_per_leg"), [(40, 100), (10**6, 100), (40, 3), (10**6, 1)]
)
def test_nodes_match_brute_force_across_tree_and_chunk_sizes(
    spark, turns_per_tree, turns_per_leg
):
    rng = random.Random(turns_per_tree)
    messages = [("user", "hi"), ("bot", "hi"), ("user", "né"), ("use", "rhi"), ("", "")]
    turn_lists = [
        rng.choices(messages, [6, 2, 1, 1, 1], k=rng.randint(0, 6)) for _ in range(200)
    ]
    turn_lists += [messages[:2]] * 100 + [
        messages[:1] * length for length in range(30, 60)
    ]
    conversations = dict(zip(rng.sample(range(-50, 5000), len(turn_lists)), turn_lists))
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    trie = build_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), ids_df, turns_per_tree, turns_per_leg
    )
    assert_same_rows(queries.trie_report(trie), brute_force_prefixes(conversations))
    end_depths_df = trie.endings.join(trie.nodes.drop("conv_id"), "node_id").select(
        "conv_id", "depth"
    )
    assert_same_rows(
        end_depths_df, [(n, len(turns)) for n, turns in conversations.items()]
    )


def test_conversations_can_be_reconstructed_from_nodes_with_turns(spark):
    rng = random.Random(5)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "né" * 5000),
        (None, None),
        ("", ""),
    ]
    conversations = {n: rng.choices(messages, k=rng.randint(1, 7)) for n in range(80)}
    rows = [
        (n, 10 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS depth", "0 AS turn_id"
    )
    trie = build_trie(turns_df, turns_per_leg=3)
    nodes = {row.node_id: row for row in trie.with_turns(turns_df).collect()}

    def get_path(node) -> list[tuple]:
        return (
            [*get_path(nodes[node.parent_id]), (node.role, node.text)]
            if node.depth
            else []
        )

    reconstructed = {
        conv_id: get_path(nodes[node_id]) for conv_id, node_id in trie.endings.collect()
    }
    expected = {
        n: [(role or "", text or "") for role, text in turns]
        for n, turns in conversations.items()
    }
    assert reconstructed == expected and len(nodes) == len(
        brute_force_prefixes(expected)
    )


def test_query_matches_brute_force_on_full_table(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        queries.read_table(spark, sample_dir, "conversations").orderBy("turn").collect()
    ):
        conversations[row.conv_id].append((row.role or "", row.text or ""))
    assert_same_rows(
        queries.list_shared_openings(spark, sample_dir),
        brute_force_prefixes(conversations),
    )


def test_handles_nulls_duplicates_ties_long_texts_and_conflicting_columns(spark):
    long_text = "é" * 300_000
    rows = [
        *[(1, 5, "bot", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "bot", long_text), (2, 1, "bot", long_text)],
        *[
            (3, 0, "user", "a"),
            (3, 0, "user", "b"),
            (4, 7, "user", "b"),
            (4, 7, "user", "a"),
        ],
        (None, 0, "user", "whose"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS key", "0 AS entry", "0 AS id"
    )
    tied_turns = [("user", "a"), ("user", "b")]
    expected = {
        1: [("", ""), ("bot", long_text)],
        2: [("", ""), *[("bot", long_text)] * 2],
        3: tied_turns,
        4: tied_turns,
    }
    assert_same_rows(
        queries.trie_report(build_trie(turns_df)), brute_force_prefixes(expected)
    )


def test_long_conversation_is_chunked_even_when_all_turns_are_identical(spark):
    columns = "sign(id) AS conv_id", "0 AS turn", "'user' AS role", "'again' AS text"
    single_chunk_df, multi_chunk_df = split_into_chunks(
        spark.range(2501).selectExpr(*columns), None, 1000, stage
    )
    assert_same_rows(single_chunk_df.selectExpr("conv_id", "size(sizes)"), [(0, 1)])
    chunk_lengths_df = multi_chunk_df.selectExpr("start", "size(sizes)")
    assert_same_rows(chunk_lengths_df, [(0, 1000), (1000, 1000), (2000, 500)])
    assert multi_chunk_df.select("stem").distinct().count() == 3


def test_empty_table(spark):
    assert (
        queries.trie_report(
            build_trie(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_node_grows_to_next_node_type_when_full():
    tree = radix_tree.RadixTree()
    first_count_by_type = {}
    for count, byte in enumerate(random.Random(1).sample(range(256), 256), 1):
        tree.insert(bytes([byte, 0]), byte)
        first_count_by_type.setdefault(type(tree.root.children).__name__, count)
        values = [value for depth, _, value in tree.prefixes(2) if depth]
        assert values == sorted(values) and len(values) == count
        assert all(tree.root.children.find(value).value == value for value in values)
    assert first_count_by_type == {"Node4": 1, "Node16": 5, "Node48": 17, "Node256": 49}


def test_paths_are_compressed_and_only_aligned_depths_are_listed():
    tree = radix_tree.RadixTree()
    for key in (b"aabbcc", b"aabbcd", b"aa"):
        tree.insert(key, key)
    first_child = tree.root.children.find(ord("a"))
    assert (first_child.depth, first_child.children.find(ord("b")).depth) == (2, 5)
    assert [(key[: 2 * depth], value) for depth, key, value in tree.prefixes(2)] == [
        (b"", None),
        (b"aa", b"aa"),
        (b"aabb", None),
        (b"aabbcc", b"aabbcc"),
        (b"aabbcd", b"aabbcd"),
    ]

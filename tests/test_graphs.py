"""Test connected components and PageRank against reference solutions."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import SparkSession

from lectern.operators.graphs import connected_components, page_rank
from lectern.plans.settings import settings
from lectern.plans.sizes import looks_small
from lectern.subtitles.jobs import keyword_centrality
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    create_df,
    read_table_rows,
    collect_tuples,
    tokenize_line,
)


def assert_page_rank(actual_df, edges):
    directed_edges = {edge for a, b in edges if a != b for edge in ((a, b), (b, a))}
    node_index = {node: i for i, node in enumerate({a for a, _ in directed_edges})}
    source, target = (
        np.array([node_index[edge[end]] for edge in directed_edges], dtype=int)
        for end in (0, 1)
    )
    degree = np.bincount(source)
    score = np.ones(len(node_index))
    for _ in range(300):
        score = 0.15 + 0.85 * np.bincount(target, (score / degree)[source])
    rows = collect_tuples(actual_df)
    assert sorted(row[0] for row in rows) == sorted(node_index)
    for node, actual_degree, actual_score in rows:
        assert actual_degree == degree[node_index[node]]
        assert actual_score == pytest.approx(score[node_index[node]], rel=5e-7)


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(200), 200)
    star = [(1999, leaf) for leaf in range(1000, 1100)]
    edges = [*pairwise(chain), *star, *star, (5000, 5000), (6000, None)]
    expected = [(node, 0) for node in chain] + [
        (n, 1000) for n in (*range(1000, 1100), 1999)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_planning_cost_stays_bounded_over_many_iterations(spark):
    chain = random.Random(3).sample(range(5000), 5000)
    actual_df = connected_components(
        create_df(spark, "a long, b long", pairwise(chain))
    )
    assert_rows_equal(actual_df, [(node, 0) for node in chain])
    assert looks_small(actual_df)


def test_connected_components_on_star_of_struct_nodes_without_broadcast(spark):
    edges_df = spark.range(1, 3000).selectExpr(
        "struct(id) AS a", "struct(3000L AS id) AS b"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        actual_df = connected_components(edges_df).select("node.id", "component.id")
        assert_rows_equal(actual_df, [(node, 1) for node in range(1, 3001)])


def test_page_rank_does_not_modify_session_config(spark, monkeypatch):
    conf_set_calls = []
    monkeypatch.setattr(spark.conf, "set", lambda *args: conf_set_calls.append(args))
    scores_df = page_rank(create_df(spark, "a long, b long", [(1, 2)]))
    assert_page_rank(scores_df, [(1, 2)])
    assert scores_df.sparkSession is spark and SparkSession.getActiveSession() is spark
    assert not conf_set_calls


def test_page_rank_with_chunked_hub_adjacency_list(spark):
    edges = [
        *[(0, leaf) for leaf in range(1, 60)],
        *pairwise(range(50, 90)),
        (1, 0),
        (7, 7),
    ]
    assert_page_rank(
        page_rank(create_df(spark, "a long, b long", edges), max_piece_links=8), edges
    )


def test_keyword_centrality(spark, data):
    stop_words = {word for (word,) in read_table_rows(data, "boring_words", "word")}
    edges = [
        pair
        for (line,) in read_table_rows(data, "subtitle_lines", "line")
        for pair in pairwise(
            word for word in tokenize_line(line) if word not in stop_words
        )
    ]
    assert_page_rank(keyword_centrality(spark, data), edges)

"""Tests comparing graph algorithms and mention reports with brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, count, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from placefeed.catalog import QUERIES
from placefeed.operators import graphs
from placefeed.operators.communities import find_communities
from placefeed.operators.sequences import adjacent_pairs
from tests.comparing import assert_rows, collect_sorted_rows, select
from tests.samples import create_df


def build_mention_graph(data_dir):
    """Return all accounts, the mention edge weights and the country code counts per account."""
    accounts = set()
    weights = Counter()
    country_counts = defaultdict(Counter)
    query = "SELECT screen_name, entities.user_mentions, country_code FROM posts"
    for name, mentions, code in select(data_dir, query):
        if name is not None:
            mentioned = {
                mention[0].lower()
                for mention in mentions or ()
                if mention and mention[0]
            }
            accounts |= {name.lower(), *mentioned}
            weights.update(
                (name.lower(), target) for target in mentioned - {name.lower()}
            )
            if code is not None:
                country_counts[name.lower()][code] += 1
    return accounts, weights, country_counts


def most_common_country(votes):
    return min(votes, key=lambda code: (-votes[code], code))


def modularity(weights, membership):
    total_weight, volumes = weights.total(), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("stretch_length", [1, 7, 1000])
def test_adjacent_pairs_are_independent_of_bucket_size(spark, stretch_length):
    sequences = {
        "long": sorted(Random(1).sample(range(-99, 99), 60)),
        None: [3, 90],
        "one": [5],
    }
    df = create_df(
        spark,
        "key string, n long",
        [(key, n) for key, values in sequences.items() for n in values],
    )
    pairs_df = adjacent_pairs(df, ["key"], col("n"), floor(col("n") / stretch_length))
    assert_rows(
        pairs_df,
        [
            (key, *pair)
            for key, values in sequences.items()
            for pair in pairwise(values)
        ],
    )


def test_finds_roots_in_deep_chain_and_wide_star_graphs(spark):
    chain_edges = [(n, n - 1) for n in range(1, 3000)]
    star_edges = [(-n, -1) for n in range(2, 2000)]
    roots_df = graphs.find_roots(
        create_df(spark, "node long, parent long", chain_edges + star_edges)
    )
    assert_rows(
        roots_df,
        [(n, 0, n) for n, _ in chain_edges] + [(n, -1, 1) for n, _ in star_edges],
    )


def test_connected_components_of_long_paths_with_shuffled_node_ids(spark):
    node_ids = Random(2).sample(range(1000), 150)
    paths = node_ids[:100], node_ids[100:148], node_ids[148:]
    edges = [edge for path in paths for edge in pairwise(path)] + [
        (node_ids[0], node_ids[0])
    ]
    components_df = graphs.connected_components(
        create_df(spark, "source long, target long", edges)
    )
    assert_rows(
        components_df,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )


def test_mention_rank_matches_reference_pagerank(spark, tables, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_BLOCK", 2)
    accounts, weights, _ = build_mention_graph(tables)
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_weights[account]
        )
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }

    in_degrees = Counter(target for _, target in weights)
    expected = [(account, in_degrees[account], scores[account]) for account in accounts]
    assert_rows(QUERIES["mention_rank"](spark, tables), expected)


def test_country_spread_matches_reference_label_propagation(spark, tables):
    accounts, weights, country_counts = build_mention_graph(tables)
    undirected_edges = {*weights, *((b, a) for a, b in weights)}
    labels = {
        account: (most_common_country(votes), 0)
        for account, votes in country_counts.items()
    }
    for step in count(1):
        votes_by_account = defaultdict(Counter)
        for neighbour, account in undirected_edges:
            if neighbour in labels and account not in labels:
                votes_by_account[account][labels[neighbour][0]] += 1
        if not votes_by_account:
            break
        labels |= {
            account: (most_common_country(votes), step)
            for account, votes in votes_by_account.items()
        }

    counts = Counter(labels.get(account, (None, None)) for account in accounts)
    assert_rows(
        QUERIES["country_spread"](spark, tables),
        [(*key, n) for key, n in counts.items()],
    )


def test_label_propagation_uses_majority_breaks_ties_by_name_and_never_relabels(spark):
    seeds_df = create_df(
        spark, "node long, label string", [(1, "B"), (2, "B"), (3, "A")]
    )
    edges = [
        (1, 4),
        (2, 4),
        (3, 4),
        (2, 5),
        (3, 5),
        (4, 6),
        (5, 6),
        (6, 7),
        (1, 3),
        (8, 9),
    ]
    edges_df = create_df(
        spark, "source long, target long", edges + [(b, a) for a, b in edges]
    )
    propagated_df = graphs.propagate_labels(seeds_df, edges_df).filter("step > 0")
    assert_rows(propagated_df, [(4, "B", 1), (5, "A", 1), (6, "A", 2), (7, "A", 3)])


def test_community_detection_separates_cliques_with_shared_hub(spark):
    cliques = [range(start, start + 8) for start in range(1, 41, 8)]
    edges = [pair for clique in cliques for pair in combinations([0, *clique], 2)]
    edges_df = create_df(
        spark, "source long, target long, weight long", [(*edge, 1) for edge in edges]
    )
    communities_df = find_communities(graphs.symmetrize_edges(edges_df))
    members = defaultdict(list)
    for node, community in collect_sorted_rows(communities_df.filter("node > 0")):
        members[community].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_mention_communities_cover_all_accounts_with_high_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    accounts, weights, _ = build_mention_graph(data_dir)
    rows = collect_sorted_rows(QUERIES["mention_communities"](spark, data_dir))
    membership = {account: community for account, community, _ in rows}
    sizes = Counter(membership.values())
    assert [account for account, _, _ in rows] == sorted(accounts)
    assert all(
        membership[community] == community and size == sizes[community]
        for _, community, size in rows
    )
    assert modularity(weights, membership) > 0.7

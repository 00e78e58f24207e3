"""Brute-force reference implementations of the graph algorithms, for graphs that fit in memory."""

import itertools
from collections import Counter, defaultdict

import numpy as np


def build_adjacency_lists(pairs):
    """Map each vertex to its set of out-neighbors, ignoring self-loops."""
    adjacency = {
        vertex: set() for src, dst in pairs if src != dst for vertex in (src, dst)
    }
    for src, dst in pairs:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def pagerank(pairs, vertices, iterations=10, alpha=0.15):
    out_degree = Counter(src for src, _ in pairs)
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass = sum(
            rank for vertex, rank in ranks.items() if not out_degree[vertex]
        )
        contributions = defaultdict(float)
        for src, dst in pairs:
            contributions[dst] += ranks.get(src, 0.0) / out_degree[src]
        base_rank = (alpha + (1 - alpha) * dangling_mass) / len(vertices)
        ranks = {
            vertex: base_rank + (1 - alpha) * contributions[vertex]
            for vertex in vertices
        }
    return ranks


def shortest_paths(adjacency, source):
    """Return the distance and shortest-path count for each vertex reachable from ``source``."""
    visited, frontier = {source: (0, 1)}, {source: 1}
    for distance in itertools.count(1):
        next_frontier = Counter()
        for vertex, path_count in frontier.items():
            next_frontier.update(
                {
                    target: path_count
                    for target in adjacency[vertex]
                    if target not in visited
                }
            )
        if not next_frontier:
            return visited
        visited.update(
            {
                vertex: (distance, path_count)
                for vertex, path_count in next_frontier.items()
            }
        )
        frontier = next_frontier


def strong_components(pairs):
    adjacency = build_adjacency_lists(pairs)
    reachable = {vertex: shortest_paths(adjacency, vertex) for vertex in adjacency}
    return {
        vertex: min(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in adjacency
    }


def betweenness(pairs):
    """Return the unnormalized betweenness centrality of each vertex."""
    adjacency = build_adjacency_lists(pairs)
    index = {vertex: i for i, vertex in enumerate(adjacency)}
    distances = np.full((len(index),) * 2, np.nan)
    path_counts = np.ones((len(index),) * 2)
    for source in index:
        for target, path_stats in shortest_paths(adjacency, source).items():
            if target != source:
                (
                    distances[index[source], index[target]],
                    path_counts[index[source], index[target]],
                ) = path_stats
    scores = {}
    for vertex, via in index.items():
        sources, targets = np.nonzero(
            distances[:, via, None] + distances[via] == distances
        )
        scores[vertex] = np.sum(
            path_counts[sources, via]
            * path_counts[via, targets]
            / path_counts[sources, targets]
        )
    return scores


def peel(pairs):
    removal_round = {vertex: None for pair in pairs for vertex in pair}
    for round_number in itertools.count(1):
        non_dangling = {src for src, dst in pairs if removal_round[dst] is None}
        dangling = [
            vertex
            for vertex, removed_in in removal_round.items()
            if removed_in is None and vertex not in non_dangling
        ]
        if not dangling:
            return removal_round
        removal_round.update(dict.fromkeys(dangling, round_number))


def triangles(pairs):
    adjacency = build_adjacency_lists(pairs)
    wedges = ((x, y, z) for x in adjacency for y in adjacency[x] for z in adjacency[y])
    return sorted(
        (x, y, z) for x, y, z in wedges if x < min(y, z) and x in adjacency[z]
    )


def suggestions(pairs, top_k):
    adjacency = build_adjacency_lists(pairs)
    rows = []
    for src, followees in adjacency.items():
        path_counts = Counter(
            c for followee in followees for c in adjacency[followee] - followees - {src}
        )
        top_candidates = sorted(
            path_counts, key=lambda candidate: (-path_counts[candidate], candidate)
        )[:top_k]
        rows += [
            (src, position, c, path_counts[c])
            for position, c in enumerate(top_candidates, 1)
        ]
    return sorted(rows)


def personalized_pagerank(pairs, sources, alpha=0.15, num_steps=60):
    """Yield each source and its personalized PageRank. Dangling vertices restart at the source."""
    ids, index = np.unique(np.array(pairs), return_inverse=True)
    src, dst = index.reshape(-1, 2).T
    out_degree = np.bincount(src, minlength=len(ids))
    for source in sources:
        restart_vector = (ids == source).astype(float)
        residual = restart_vector
        scores = np.zeros(len(ids))
        for _ in range(num_steps):
            scores += alpha * residual
            contributions = np.bincount(dst, residual[src] / out_degree[src], len(ids))
            residual = (1 - alpha) * (
                contributions + restart_vector * residual[out_degree == 0].sum()
            )
        yield source, dict(zip(ids.tolist(), scores.tolist()))


def modularity(pairs, community):
    edges = {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
    internal_edge_count = sum(community[u] == community[v] for u, v in edges)
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def area_under_roc(positive_scores, negative_scores):
    positives = np.array(positive_scores)[:, None]
    negatives = np.array(negative_scores)[None, :]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))

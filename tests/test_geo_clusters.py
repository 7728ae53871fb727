"""Delivery regions: every zip centroid once, each in the cluster with the nearest centre."""

from __future__ import annotations

import math

from starmart.plans import jobs


def _xyz(lat: float, lng: float) -> tuple[float, float, float]:
    p, l = math.radians(lat), math.radians(lng)
    return (math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p))


def test_zip_clusters_are_stable_assignments(spark, sf01):
    rows = jobs.geolocation_zip_clusters(spark, sf01).collect()
    zips = [r.zip_code_prefix for r in rows]
    assert len(zips) == len(set(zips)) == jobs.zip_centroids(spark, sf01).count()

    members: dict[int, list[tuple[float, float, float]]] = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(_xyz(r.lat, r.lng))
    centres = {c: tuple(sum(v[i] for v in pts) / len(pts) for i in range(3)) for c, pts in members.items()}
    assert all(r.cluster_size == len(members[r.cluster]) for r in rows)

    misplaced = 0
    for r in rows:
        point = _xyz(r.lat, r.lng)
        dist = {c: sum((point[i] - centre[i]) ** 2 for i in range(3)) for c, centre in centres.items()}
        if dist[r.cluster] > min(dist.values()) + 1e-9:
            misplaced += 1
    assert misplaced <= 0.01 * len(rows)

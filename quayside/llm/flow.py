"""Minimum-cost flow on a bipartite supplier-receiver graph (the transportation problem)."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the supplier-by-receiver flow matrix that routes all supply at minimum total cost.

    All inputs are integers, and ``costs[supplier, receiver]`` is the unit cost. Uses successive
    shortest paths, where an augmenting path may cancel flow sent along an earlier one.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"{supplies.sum()} units do not fit into a capacity of {capacities.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    remaining_supply = supplies.astype(np.int64)
    remaining_capacity = capacities.astype(np.int64)
    while remaining_supply.any():
        distances, prev_supplier, prev_receiver = _shortest_paths(
            flow, remaining_supply > 0, costs
        )
        sink = np.where(remaining_capacity > 0, distances, np.inf).argmin()
        forward_arcs, backward_arcs, supplier = (
            [(prev_supplier[sink], sink)],
            [],
            prev_supplier[sink],
        )
        while (receiver := prev_receiver[supplier]) >= 0:
            backward_arcs.append((supplier, receiver))
            supplier = prev_supplier[receiver]
            forward_arcs.append((supplier, receiver))
        bottleneck = min(
            remaining_supply[supplier],
            remaining_capacity[sink],
            *(flow[arc] for arc in backward_arcs),
        )
        for arc in forward_arcs:
            flow[arc] += bottleneck
        for arc in backward_arcs:
            flow[arc] -= bottleneck
        remaining_supply[supplier] -= bottleneck
        remaining_capacity[sink] -= bottleneck
    return flow


def _shortest_paths(
    flow: np.ndarray, is_source: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual graph and return receiver distances and all predecessors."""
    supplier_dist = np.where(is_source, 0, np.inf)
    prev_receiver = np.full(costs.shape[0], -1)
    receiver_dist = np.full(costs.shape[1], np.inf)
    prev_supplier = np.full(costs.shape[1], -1)
    while True:
        forward = supplier_dist[:, None] + costs
        improved = forward.min(axis=0) < receiver_dist
        if not improved.any():
            return receiver_dist, prev_supplier, prev_receiver
        receiver_dist[improved] = forward.min(axis=0)[improved]
        prev_supplier[improved] = forward.argmin(axis=0)[improved]
        backward = np.where(flow > 0, receiver_dist - costs, np.inf)
        improved = backward.min(axis=1) < supplier_dist
        supplier_dist[improved] = backward.min(axis=1)[improved]
        prev_receiver[improved] = backward.argmin(axis=1)[improved]

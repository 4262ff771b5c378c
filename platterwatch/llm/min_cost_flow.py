"""Min-cost flow from suppliers to consumers, where a supplier's cost is convex in its utilization.

Each supplier's capacity is split into equal steps of increasing unit cost, and arcs to consumers
have zero cost. Any augmenting path that starts with the cheapest remaining step is therefore a
shortest path. The successive shortest path algorithm processes the steps in order and augments as
much as possible at each one, rerouting existing flow where that frees capacity.
"""

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

COST_STEPS = 32


class _FlowNetwork:
    def __init__(
        self, demand: Mapping[Hashable, int], arcs: Mapping[Hashable, Sequence]
    ):
        self._room, self._arcs = dict(demand), arcs
        # Consumers with no path to unmet demand. Later augmentations cannot unblock them.
        self._blocked = set()
        self.inflow = {consumer: {} for consumer in demand}

    def send(self, supplier: Hashable, supply: int) -> None:
        """Augment flow from a supplier until ``supply`` is exhausted or no path remains."""
        while supply and (path := self._path_from(supplier)):
            rerouted = [
                (next_arc[0], prev_arc[1]) for prev_arc, next_arc in zip(path, path[1:])
            ]
            sink = path[-1][1]
            amount = min(
                supply,
                self._room[sink],
                *(self.inflow[dst][src] for src, dst in rerouted),
            )
            for arcs, delta in ((path, amount), (rerouted, -amount)):
                for src, dst in arcs:
                    if flow := self.inflow[dst].pop(src, 0) + delta:
                        self.inflow[dst][src] = flow
            self._room[sink] -= amount
            supply -= amount

    def _path_from(self, origin: Hashable) -> list[tuple]:
        """Return the forward arcs of an augmenting path to a consumer with unmet demand.

        Each supplier after the first reroutes flow away from the previous arc's consumer.
        """
        queue = deque([([origin], [])])
        seen_suppliers = set()
        seen_consumers = set()
        while queue:
            candidates, path = queue.popleft()
            for supplier in (node for node in candidates if node not in seen_suppliers):
                seen_suppliers.add(supplier)
                for consumer in self._arcs[supplier]:
                    if consumer in seen_consumers or consumer in self._blocked:
                        continue
                    if self._room[consumer]:
                        return [*path, (supplier, consumer)]
                    seen_consumers.add(consumer)
                    queue.append((self.inflow[consumer], [*path, (supplier, consumer)]))
        self._blocked |= seen_consumers
        return []


def min_cost_flow(
    supply: Mapping[Hashable, int],
    demand: Mapping[Hashable, int],
    arcs: Mapping[Hashable, Sequence],
    steps: int = COST_STEPS,
) -> dict[Hashable, dict[Hashable, int]]:
    """Return the min-cost maximum flow as ``{consumer: {supplier: amount}}``.

    ``arcs`` lists the consumers that each supplier may serve. Ties are broken by input order.
    """
    network = _FlowNetwork(demand, arcs)
    for step in range(steps):
        for supplier, capacity in supply.items():
            network.send(
                supplier, capacity * (step + 1) // steps - capacity * step // steps
            )
    return network.inflow

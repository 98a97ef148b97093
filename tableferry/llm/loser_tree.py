"""K-way merge of sorted runs using a loser tree (Knuth, TAOCP volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Yield the items of all runs in sorted order. The merge is stable: ties follow run order.

    Each internal node stores the run that lost the comparison at that node. Replacing the winner
    therefore only updates its path to the root, with one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, EXHAUSTED) for iterator in iterators]
    k = len(iterators)
    if not k:
        return

    def precedes(i: int, j: int) -> bool:
        if heads[i] is EXHAUSTED or heads[j] is EXHAUSTED:
            return heads[j] is EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], EXHAUSTED)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2

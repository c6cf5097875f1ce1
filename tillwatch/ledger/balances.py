"""Running balances over arrays of steps. A step's delta is applied only if its required balance is met."""

import numpy as np

# Below this many runs, vectorising across runs is slower than processing each one separately.
MIN_VECTORISED_RUNS = 16


def compute_balances_before(
    starts: np.ndarray,
    opening_balances: np.ndarray,
    required_balances: np.ndarray,
    deltas: np.ndarray,
) -> np.ndarray:
    """Return the balance before each step, given each run's start index and opening balance.

    Runs advance together, one vectorised step at a time. The last few active runs are finished individually.
    """
    balances_before = np.empty(len(required_balances))
    ends = np.append(starts[1:], len(required_balances))
    indices, balances = starts, opening_balances
    while len(indices) >= MIN_VECTORISED_RUNS:
        balances_before[indices] = balances
        balances = np.where(
            balances < required_balances[indices], balances, balances + deltas[indices]
        )
        has_next = indices + 1 < ends
        indices = indices[has_next] + 1
        balances = balances[has_next]
        ends = ends[has_next]
    for index, end, balance in zip(indices, ends, balances, strict=True):
        balances_before[index:end] = _compute_run_balances(
            balance, required_balances[index:end], deltas[index:end]
        )[:-1]
    return balances_before


def closing_balance(
    opening_balance: float, required_balances: np.ndarray, deltas: np.ndarray
) -> float:
    """Return the final balance after a single run of steps."""
    return float(_compute_run_balances(opening_balance, required_balances, deltas)[-1])


def _compute_run_balances(
    opening_balance: float, required_balances: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Return the balance before each step, followed by the closing balance.

    A cumulative sum is enough if no step is declined. Otherwise the steps must be evaluated sequentially.
    """
    balances = opening_balance + np.append(0, deltas.cumsum())
    if (balances[:-1] < required_balances).any():
        balance, steps = float(opening_balance), zip(
            required_balances.tolist(), deltas.tolist(), strict=True
        )
        balances[1:] = [
            balance := balance if balance < required else balance + delta
            for required, delta in steps
        ]
    return balances

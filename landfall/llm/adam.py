"""The Adam optimizer (Kingma and Ba, 2015), for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimize ``parameters`` in place using ``gradient_fn``. The learning rate decays to zero over the second half."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = float(
            rate * bias_correction * min(1, 2 * (steps + 1 - step) / steps)
        )
        for param, grad, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

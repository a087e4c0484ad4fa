"""Default parameters of a planning run, kept in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PlanningParams:
    """Training share and stock-policy settings."""

    train_frac: float = 0.75
    service_level: float = 0.95
    holding_rate: float = 0.20
    order_cost: float = 50.0
    weeks_per_year: int = 52
    # Safety factor z for the service levels planners usually pick.
    z_by_service_level: dict = field(
        default_factory=lambda: {0.90: 1.28, 0.95: 1.645, 0.98: 2.054, 0.99: 2.326}
    )


DEFAULTS = PlanningParams()

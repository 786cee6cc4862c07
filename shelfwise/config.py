"""Business parameters of the pricing engine.

Every threshold, depth and weight the jobs use lives here as a frozen
dataclass, so a run can override one value without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class InventoryRules:
    """Thresholds and depths of the five inventory rules and the sibling guard.

    Rules are tried in this order and the first match wins: clearance,
    zero-sales risk, perishable overstock, seasonal ramp-down, replenish hold.
    """

    # clearance: days on hand above this multiple of the target, item discontinued
    clearance_doh_ratio: float = 1.5
    clearance_depth: float = 0.30
    # zero-sales risk: open incident with stock left
    zero_sales_depth: float = 0.20
    # perishable overstock: days on hand above this share of shelf life
    perishable_life_share: float = 0.6
    perishable_depth: float = 0.15
    # seasonal ramp-down: long target cover and a falling sales trend
    seasonal_expected_doh: float = 45.0
    seasonal_trend: float = -0.15
    seasonal_depth: float = 0.10
    # replenish hold: about to run out with nothing on order
    replenish_doh: float = 7.0
    # sibling guard: a full-price sibling within this relative price band caps the markdown
    sibling_band: float = 0.15
    sibling_cap: float = 0.10


@dataclass(frozen=True)
class KviScoring:
    """Weights of the KVI score, the legacy-list bonus and the tier cut-offs."""

    w_velocity: float = 0.35
    w_breadth: float = 0.25
    w_frequency: float = 0.20
    w_discount: float = 0.20
    legacy_bonus: float = 10.0
    # velocity = 0.6 * 13-week sales + 0.4 * 365-day sales
    w_sales_13wk: float = 0.6
    w_sales_365: float = 0.4
    # defaults when an item sold no line in the cluster
    default_frequency: float = 0.0
    default_discount_rate: float = 0.5
    # days on hand reported in scores when the export has none
    missing_doh: float = 999.0
    # right-closed tier cut-offs: score <= 20 Long-tail, <= 50 Background, <= 80 Traffic Driver
    long_tail_max: float = 20.0
    background_max: float = 50.0
    traffic_driver_max: float = 80.0


# Blend weights per KVI tier: (demand, margin, category).
TIER_WEIGHTS: dict[str, tuple[float, float, float]] = {
    "Super KVI": (0.50, 0.31, 0.19),
    "Traffic Driver": (0.45, 0.37, 0.18),
    "Background": (0.24, 0.53, 0.23),
    "Long-tail": (0.20, 0.58, 0.22),
}
# Tier used for unknown or missing tiers.
FALLBACK_TIER = "Background"


@dataclass(frozen=True)
class Pricing:
    """Price band, demand, margin and category parameters."""

    band_down: float = 0.30
    band_up: float = 0.15
    elasticity_cap_factor: float = 0.15
    default_elasticity: float = -1.2
    hold_lift: float = 1.02
    margin_over_cost: float = 1.20
    category_doh_ratio: float = 1.2
    category_factor: float = 0.98
    tier_weights: dict[str, tuple[float, float, float]] = field(
        default_factory=lambda: dict(TIER_WEIGHTS))


@dataclass(frozen=True)
class Segmentation:
    """Store clustering parameters."""

    k: int = 5
    seed: int = 42
    max_iter: int = 300

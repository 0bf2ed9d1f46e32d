"""Validated configuration. The defaults reproduce the feature representation of the deployed value model."""

from collections.abc import Collection
from dataclasses import dataclass, field, fields, is_dataclass, replace

from tiercast.features.derived import resolve_derived
from tiercast.schema import (
    FLOOR,
    FOLDS,
    LOYALTY,
    LOYALTY_LEVELS,
    MAX_TREE_DEPTH,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    SEED,
)

SELECTION_STRATEGIES = (
    "none",
    "variance",
    "correlation",
    "mutual_info",
    "model",
    "vif",
)
FOLD_SCHEMES = ("auto", "kfold", "stratified", "repeated", "shuffle", "timeseries")
# These schemes hold out every row exactly once, so their out-of-fold predictions can be pooled.
POOLED_SCHEMES = FOLD_SCHEMES[:3]
SEARCH_METHODS = ("random", "grid", "halving")
STAGES = (
    "validation",
    "baselines",
    "benchmark",
    "comparison",
    "optimization",
    "tuning",
    "importance",
)

CategoryLevels = tuple[tuple[str, int], ...]


def require_choice(setting: str, value, allowed: Collection) -> None:
    if value not in allowed:
        raise ValueError(
            f"unknown {setting} {value!r}; choose from {', '.join(map(str, allowed))}"
        )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningConfig:
    """Settings for cleaning raw inputs.

    The defaults leave observed training values unchanged: invalid recency is flagged, not corrected, and the clip
    bounds lie outside the training range, so they only stop a polynomial from extrapolating on extreme input.

    ``categories`` lists additional categorical columns with the 0/1 codes of their levels; they are handled like the
    membership column. If ``loyalty_levels`` is empty, the membership column isn't read. If ``floor`` is ``None``,
    numeric columns may be negative but can't be log-transformed.
    """

    numerics: tuple[str, ...] = NUMERIC_COLUMNS
    loyalty_levels: CategoryLevels = LOYALTY_LEVELS
    categories: tuple[tuple[str, CategoryLevels], ...] = ()
    floor: float | None = FLOOR
    recency_policy: str = "flag"
    quality_flags: bool = False
    numeric_fill: str = "median"
    fill_neighbours: int = 5
    loyalty_fill: int | None = None
    missing_indicators: bool = True
    outlier_policy: str = "clip"
    outlier_quantiles: tuple[float, float] = (0.0, 1.0)
    outlier_margin: float = 0.5

    def __post_init__(self):
        require_choice("recency_policy", self.recency_policy, ("flag", "clip", "none"))
        require_choice("numeric_fill", self.numeric_fill, ("median", "mean", "knn"))
        require_choice("loyalty_fill", self.loyalty_fill, (None, 0, 1))
        require_choice("outlier_policy", self.outlier_policy, ("clip", "flag", "none"))
        low, high = self.outlier_quantiles
        _require(
            0 <= low < high <= 1,
            "outlier_quantiles must be two rising shares between 0 and 1",
        )
        _require(self.outlier_margin >= 0, "outlier_margin can't be negative")
        _require(self.floor is None or self.floor > 0, "floor must be positive")
        codes = {code for _, levels in self.coded.values() for _, code in levels}
        _require(codes <= {0, 1}, "a category's levels must be coded as 0 or 1")
        _require(self.fill_neighbours >= 1, "fill_neighbours must be at least 1")

    @property
    def coded(self) -> dict[str, tuple[str, CategoryLevels]]:
        """Mapping from each binary-encoded input's name to its source column and levels."""
        membership = (
            {LOYALTY: (MEMBERSHIP, self.loyalty_levels)} if self.loyalty_levels else {}
        )
        return membership | {
            column: (column, levels) for column, levels in self.categories
        }

    @property
    def input_columns(self) -> tuple[str, ...]:
        return (*self.numerics, *(column for column, _ in self.coded.values()))


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering settings: derived features, log transform, polynomial expansion, scaling and selection.

    ``without`` lists raw columns to exclude, along with every flag and derived column that depends on them.
    """

    derived: str | tuple[str, ...] = "none"
    log: bool = True
    degree: int = 3
    scale: bool = True
    selection: str = "variance"
    select_k: int | None = None
    correlation_threshold: float = 0.999
    vif_threshold: float = 6.0
    without: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "derived", resolve_derived(self.derived))
        require_choice("selection", self.selection, SELECTION_STRATEGIES)
        _require(self.degree >= 1, "degree must be at least 1")
        _require(
            self.select_k is None or self.select_k >= 1, "select_k must be at least 1"
        )

    def first_order(self) -> "FeatureConfig":
        return replace(self, degree=1)

    def for_trees(self) -> "FeatureConfig":
        """Return a copy with polynomial expansion, log transform and scaling disabled.

        Trees are invariant to monotonic transforms and learn interactions directly.
        """
        return replace(self, degree=1, log=False, scale=False)


@dataclass(frozen=True)
class RunConfig:
    """Settings for an end-to-end run.

    ``skip`` lists stages to skip. ``expected_widths`` (feature counts at degrees 1 to 3) and ``expected_cv_r2`` pin
    the feature representation: when set, the run fails validation if it no longer reproduces them. ``max_tree_depth``
    limits forests and tuned trees, whose size otherwise grows with the row count. ``micro_clusters`` and
    ``silhouette_anchors`` control how closely Ward clustering and the silhouette score are approximated.
    """

    cleaning: CleaningConfig = field(default_factory=CleaningConfig)
    features: FeatureConfig = field(default_factory=FeatureConfig)
    drop_duplicates: bool = False
    drop_invalid_recency: bool = False
    test_share: float = 0.2
    strata: int = 10
    seed: int = SEED
    folds: int = FOLDS
    fold_scheme: str = "auto"
    search_method: str = "random"
    search_draws: int = 15
    tune_advanced: bool = False
    advanced_draws: int = 20
    finalist_draws: tuple[tuple[str, int], ...] = (
        ("poly_ridge", 25),
        ("random_forest", 25),
        ("boosting", 30),
    )
    permutation_repeats: int = 30
    benchmark_repeats: int = 3
    max_tree_depth: int = MAX_TREE_DEPTH
    micro_clusters: int = 1_024
    silhouette_anchors: int = 512
    skip: tuple[str, ...] = ()
    ignore_failed_checks: bool = False
    expected_widths: tuple[int, int, int] | None = None
    expected_cv_r2: float | None = None

    def __post_init__(self):
        require_choice("fold_scheme", self.fold_scheme, FOLD_SCHEMES)
        require_choice("search_method", self.search_method, SEARCH_METHODS)
        for stage in self.skip:
            require_choice("stage", stage, STAGES)
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require(self.folds >= 2, "folds must be at least 2")
        for name in (
            "strata",
            "benchmark_repeats",
            "micro_clusters",
            "silhouette_anchors",
        ):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        _require(
            1 <= self.max_tree_depth <= MAX_TREE_DEPTH,
            f"max_tree_depth must lie between 1 and {MAX_TREE_DEPTH}",
        )
        trial_counts = [
            self.search_draws,
            self.advanced_draws,
            *(count for _, count in self.finalist_draws),
        ]
        _require(min(trial_counts) >= 1, "a search needs at least one draw")

    def runs(self, stage: str) -> bool:
        return stage not in self.skip

    def for_pooling(self) -> "RunConfig":
        """Return the config for pooled leaderboards, falling back to ``auto`` if the fold scheme can't be pooled."""
        return (
            self
            if self.fold_scheme in POOLED_SCHEMES
            else replace(self, fold_scheme="auto")
        )


def config_from_dict(settings: dict, kind: type = RunConfig):
    """Build a configuration from parsed JSON, raising ``ValueError`` on unknown keys."""

    def lists_to_tuples(value):
        return tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value

    field_types = {setting.name: setting.type for setting in fields(kind)}
    values = {}
    for name, value in settings.items():
        require_choice("setting", name, field_types)
        values[name] = (
            config_from_dict(value, field_types[name])
            if is_dataclass(field_types[name])
            else lists_to_tuples(value)
        )
    return kind(**values)

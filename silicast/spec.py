"""Declarative description of a plant-sensor series and of every model feature.

A :class:`SeriesSpec` names the series key, the time column, the bucket length
and the role of every measure column (feed, sensor, target, leak).  Every
operator in the package reads its column names from a spec, so no plant column
name is hard-coded in the operators themselves.

:func:`feature_catalog` declares each model feature once (name, tier, family,
look-back and a readable label).  Training, inference, what-if scoring and the
recursive forecast all read this one declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STAT_SUFFIXES = ("mean", "std", "min", "max")


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles of a raw sensor log and the bucket it is rolled up into."""

    keys: tuple[str, ...] = ("line_id",)
    time: str = "ts"
    step_seconds: int = 3600
    feeds: tuple[str, ...] = ("iron_feed_pct", "silica_feed_pct")
    sensors: tuple[str, ...] = (
        "starch_flow", "amina_flow", "ore_pulp_flow", "ore_pulp_ph", "ore_pulp_density",
        "air_flow_01", "air_flow_02", "air_flow_03", "air_flow_04", "air_flow_05", "air_flow_06", "air_flow_07",
        "level_01", "level_02", "level_03", "level_04", "level_05", "level_06", "level_07",
    )
    target: str = "silica_conc_pct"
    leaks: tuple[str, ...] = ("iron_conc_pct",)
    # Sensor groups summarised across columns, and the divisor of the ratio features.
    air_group: tuple[str, ...] = ("air_flow_01", "air_flow_02", "air_flow_03", "air_flow_04",
                                  "air_flow_05", "air_flow_06", "air_flow_07")
    level_group: tuple[str, ...] = ("level_01", "level_02", "level_03", "level_04",
                                    "level_05", "level_06", "level_07")
    ratio_numerators: tuple[tuple[str, str], ...] = (("ratio_amina_pulp", "amina_flow"),
                                                    ("ratio_starch_pulp", "starch_flow"))
    ratio_divisor: str = "ore_pulp_flow"
    # Sensors an operator cannot adjust; every other sensor mean is a lever.
    fixed_sensors: tuple[str, ...] = ("ore_pulp_flow", "ore_pulp_density")
    sensor_lags: tuple[int, ...] = (1, 2, 3)
    rolling_windows: tuple[int, ...] = (3, 6)
    target_lags: tuple[int, ...] = (1, 2, 3)
    ewm_halflives: tuple[int, ...] = (2, 6, 12)
    target_rolling_windows: tuple[int, ...] = (6, 12)
    # Hours of label delay: the target is known only up to t - label_delay.
    label_delay: int = 1

    # ---- column roles -------------------------------------------------
    @property
    def measures(self) -> tuple[str, ...]:
        """The 23 measure columns in table order: feeds, sensors, leaks, target."""
        return self.feeds + self.sensors + self.leaks + (self.target,)

    @property
    def mean_only(self) -> tuple[str, ...]:
        """Columns rolled up by their mean alone (constant within an hour, or lab assays)."""
        return self.feeds + self.leaks + (self.target,)

    @property
    def statistics(self) -> tuple[str, ...]:
        """The hourly statistics in a stable order: feeds, leak, target, then sensor stats."""
        out = list(self.feeds) + list(self.leaks) + [self.target]
        for s in self.sensors:
            out += [f"{s}__{a}" for a in STAT_SUFFIXES]
        return tuple(out)

    @property
    def process_statistics(self) -> tuple[str, ...]:
        """Statistics that are model inputs: feeds and sensor statistics (78)."""
        out = list(self.feeds)
        for s in self.sensors:
            out += [f"{s}__{a}" for a in STAT_SUFFIXES]
        return tuple(out)

    @property
    def history_columns(self) -> tuple[str, ...]:
        """Feeds plus sensor hourly means: the columns given lags, rolls and EWMs."""
        return self.feeds + tuple(f"{s}__mean" for s in self.sensors)

    @property
    def history_variables(self) -> tuple[str, ...]:
        """Raw variable names that history requests carry (feeds and sensor names)."""
        return self.feeds + self.sensors

    @property
    def levers(self) -> tuple[str, ...]:
        return tuple(f"{s}__mean" for s in self.sensors if s not in self.fixed_sensors)

    @property
    def anchor(self) -> str:
        """The one-step target lag that a change model adds back."""
        return f"{self.target}__lag{self.label_delay}h"

    @property
    def required_inputs(self) -> tuple[str, ...]:
        return self.history_columns + (self.anchor,)

    @property
    def target_history(self) -> tuple[str, ...]:
        """Features built from the target's own past."""
        return tuple(f.name for f in feature_catalog(self) if f.family.startswith("target"))


@dataclass(frozen=True)
class Feature:
    name: str
    tier: str        # core | extended
    family: str      # statistic | lag | rolling | target_lag | time | ewm | diff | slope | cross | ratio | target_dynamics
    source: str      # the hourly column it is derived from ('' for cross-column features)
    lookback: int    # hours of history the feature reads
    label: str


_STAT_WORDS = {"mean": "mean", "std": "std. dev.", "min": "minimum", "max": "maximum"}


def _pretty(col: str) -> str:
    base, _, stat = col.partition("__")
    name = base.replace("_", " ")
    return f"{name} ({_STAT_WORDS[stat]})" if stat else name


def feature_catalog(spec: SeriesSpec) -> tuple[Feature, ...]:
    """All 309 model features in their canonical order (188 core, then 121 extended)."""
    fs: list[Feature] = []
    hist = spec.history_columns
    for c in spec.process_statistics:
        fs.append(Feature(c, "core", "statistic", c, 0, _pretty(c)))
    for c in hist:
        for k in spec.sensor_lags:
            fs.append(Feature(f"{c}__lag{k}h", "core", "lag", c, k, f"{_pretty(c)}, {k}h ago"))
    for c in hist:
        for n in spec.rolling_windows:
            fs.append(Feature(f"{c}__roll{n}h_mean", "core", "rolling", c, n - 1,
                              f"{_pretty(c)}, {n}h moving mean"))
    y = spec.target
    for k in spec.target_lags:
        fs.append(Feature(f"{y}__lag{k}h", "core", "target_lag", y, k, f"{_pretty(y)}, {k}h ago"))
    fs.append(Feature("hour_sin", "core", "time", "", 0, "hour of day (sine)"))
    fs.append(Feature("hour_cos", "core", "time", "", 0, "hour of day (cosine)"))
    for c in hist:
        for h in spec.ewm_halflives:
            fs.append(Feature(f"{c}__ewm{h}h", "extended", "ewm", c, -1,
                              f"{_pretty(c)}, exponential mean {h}h"))
    for c in hist:
        fs.append(Feature(f"{c}__diff1h", "extended", "diff", c, 1, f"{_pretty(c)}, 1h change"))
        fs.append(Feature(f"{c}__slope3h", "extended", "slope", c, 3, f"{_pretty(c)}, 3h slope"))
    for group, gname in ((spec.air_group, "air_flow"), (spec.level_group, "level")):
        for a in STAT_SUFFIXES:
            fs.append(Feature(f"cross_{gname}_{a}", "extended", "cross", "", 0,
                              f"{gname.replace('_', ' ')} across columns ({_STAT_WORDS[a]})"))
    for name, num in spec.ratio_numerators:
        fs.append(Feature(name, "extended", "ratio", "", 0,
                          f"{num.replace('_', ' ')} over {spec.ratio_divisor.replace('_', ' ')}"))
    fs.append(Feature("ratio_air_total_pulp", "extended", "ratio", "", 0,
                      f"total air flow over {spec.ratio_divisor.replace('_', ' ')}"))
    fs.append(Feature(f"{y}__mom1h", "extended", "target_dynamics", y, 2, f"{_pretty(y)}, 1h momentum"))
    for n in spec.target_rolling_windows:
        fs.append(Feature(f"{y}__lagroll{n}h_mean", "extended", "target_dynamics", y, n,
                          f"{_pretty(y)}, mean of previous {n}h"))
        fs.append(Feature(f"{y}__lagroll{n}h_std", "extended", "target_dynamics", y, n,
                          f"{_pretty(y)}, std. dev. of previous {n}h"))
    return tuple(fs)


def feature_names(spec: SeriesSpec, tier: str | None = None) -> list[str]:
    return [f.name for f in feature_catalog(spec) if tier is None or f.tier == tier]


def max_lookback(spec: SeriesSpec) -> int:
    """Longest finite look-back of any feature, in buckets."""
    return max(f.lookback for f in feature_catalog(spec))


DEFAULT_SPEC = SeriesSpec()


@dataclass(frozen=True)
class ModelSettings:
    """Boosted-tree settings; ``max_iter`` is the first number of rounds tried, not a limit."""

    max_iter: int = 10
    step_size: float = 0.1
    max_depth: int = 4
    min_instances_per_node: int = 5
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "all"
    min_info_gain: float = 0.0
    loss: str = "squared"
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def as_map(self) -> dict[str, float]:
        fss = self.feature_subset_strategy
        frac = 1.0 if fss == "all" else float(fss) if fss.replace(".", "", 1).isdigit() else -1.0
        return {"max_iter": float(self.max_iter), "step_size": self.step_size,
                "max_depth": float(self.max_depth), "min_instances_per_node": float(self.min_instances_per_node),
                "subsampling_rate": self.subsampling_rate, "feature_fraction": frac,
                "min_info_gain": self.min_info_gain}

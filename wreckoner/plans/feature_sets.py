"""Model input features, their five groups, and the feature sets compared in ablation studies."""

from collections.abc import Iterable, Mapping, Sequence

from wreckoner.schema import ROAD_FLAGS

Features = Sequence[str]
FeatureSets = Mapping[str, Features]

WEATHER_FEATURES = (
    "temperature_f",
    "wind_chill_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

# Weather stations omit these readings when there is nothing to report, so missing means zero.
ZERO_FILLED_FEATURES = ("wind_chill_f", "wind_speed_mph", "precipitation_in")

# Maps each encoded categorical column to its source string column.
ENCODED_COLUMNS = {
    "state_id": "state",
    "daytime_id": "sunrise_sunset",
    "source_id": "source",
}

COORDINATES = ("start_lat", "start_lng")
CONTINUOUS_FEATURES = (*COORDINATES, "distance_mi", *WEATHER_FEATURES, "duration")
ORDERED_FEATURES = (
    *COORDINATES,
    "distance_mi",
    *WEATHER_FEATURES,
    *ROAD_FLAGS,
    "duration",
)
STANDARD_FEATURES = (*ORDERED_FEATURES, "daytime_id", "source_id")
FEATURES_WITH_STATE = (*ORDERED_FEATURES, *ENCODED_COLUMNS)

# Clustering and PCA include the label, to show which features correlate with severity.
CLUSTER_FEATURES = ("label", *STANDARD_FEATURES)

FEATURE_GROUPS = {
    "source": ("source_id",),
    "road": ROAD_FLAGS,
    "location": COORDINATES,
    "environment": (*WEATHER_FEATURES, "daytime_id"),
    "accident": ("distance_mi", "duration"),
}
FEATURE_GROUPS_WITH_STATE = {**FEATURE_GROUPS, "location": ("state_id", *COORDINATES)}


def get_group_features(
    names: Iterable[str], groups: FeatureSets = FEATURE_GROUPS
) -> Features:
    """Return the features of the named groups, in standard order."""
    selected = {feature for name in names for feature in groups[name]}
    return tuple(feature for feature in FEATURES_WITH_STATE if feature in selected)


def build_leave_one_group_out_sets(
    groups: FeatureSets = FEATURE_GROUPS,
) -> dict[str, Features]:
    """Build feature sets that each exclude one group: ``no_source``, ``no_road`` and so on."""
    return {
        f"no_{name}": get_group_features(groups.keys() - {name}, groups)
        for name in groups
    }


def build_location_feature_sets(
    groups: FeatureSets = FEATURE_GROUPS,
) -> dict[str, Features]:
    """Pair location with each other group (e.g. ``location_road``), then add ``location_only``."""
    pairs = {
        f"location_{name}": get_group_features(["location", name], groups)
        for name in groups
        if name != "location"
    }
    return {**pairs, "location_only": get_group_features(["location"], groups)}


MINIMAL_LOCATION_SETS = {"state_only": ("state_id",), "location_only": COORDINATES}

FEATURE_SETS = {
    "all": STANDARD_FEATURES,
    "all_with_state": FEATURES_WITH_STATE,
    **build_leave_one_group_out_sets(),
    **build_location_feature_sets(),
    **MINIMAL_LOCATION_SETS,
}

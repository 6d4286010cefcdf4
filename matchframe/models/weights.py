"""Conversion between networks and tables with one row per weight: `(layer, unit, slot, weight)`.

In layer 1, `unit` is the hidden unit index and `slot` is the input index. Layer 2 has only unit 0,
and its slots index the hidden units. Slot -1 is a unit's bias.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models.network import BIAS_SLOT, HIDDEN_UNITS, Network
from matchframe.operators.grouping import aggregate
from matchframe.schemas import FEATURES, WEIGHT_SCHEMA
from matchframe.sources.tables import read_table, create_small_dataframe


def network_from_table(
    weights_df: DataFrame, width: int, hidden_units: int = HIDDEN_UNITS
) -> Network:
    """Load a network of the given shape from a weights table.

    Missing weights default to 0 and out-of-range rows are ignored, so the data collected to the
    driver is bounded by the network shape rather than the table size.
    """
    bounds_filter = f"""
        layer = 1 AND unit BETWEEN 0 AND {hidden_units - 1} AND slot BETWEEN {BIAS_SLOT} AND {width - 1}
        OR layer = 2 AND unit = 0 AND slot BETWEEN {BIAS_SLOT} AND {hidden_units - 1}"""
    summed_df = aggregate(
        weights_df.filter(bounds_filter),
        ["layer", "unit", "slot"],
        {"weight": "sum(weight)"},
    )
    network = Network.zeros(width, hidden_units)
    hidden, output = network.layers()
    for layer, unit, slot, weight in summed_df.collect():
        if layer == 1:
            hidden[slot, unit] = weight
        else:
            output[slot] = weight
    return network


def load_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the network from the `net_weights` table in `data_dir`. It takes the 19 features as inputs."""
    return network_from_table(read_table(spark, data_dir, "net_weights"), len(FEATURES))


def network_to_table(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a weights table that `network_from_table` can load."""
    hidden, output = network.layers()
    units = range(hidden.shape[1])
    slots = range(BIAS_SLOT, network.width)
    rows = [(1, unit, slot, hidden[slot, unit]) for unit in units for slot in slots]
    rows += [(2, 0, slot, output[slot]) for slot in (BIAS_SLOT, *units)]
    return create_small_dataframe(spark, rows, WEIGHT_SCHEMA)

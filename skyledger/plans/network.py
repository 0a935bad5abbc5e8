"""Jobs that analyze aircraft rotations, passenger connections and the route network."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import aircraft, network, traffic, trips
from skyledger.sources.tables import read_table


def aircraft_flight_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flights, active days and estimated hours per month and to date.

    Maintenance is scheduled by hours flown. Cancelled flights and unknown aircraft are excluded.
    """
    return aircraft.monthly_flight_time(read_table(spark, data_dir, "flights"))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an aircraft's late arrival delays its next departure, by hour.

    The inbound leg is bucketed as 'on_time', 'slight' (1+ min), 'late' (15+) or 'very_late' (60+).
    """
    return aircraft.delay_propagation(read_table(spark, data_dir, "flights"))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each aircraft's propagated delays within a day back to the flight that started them.

    The total delay of a chain is attributed to its first flight.
    """
    return aircraft.delay_chains(read_table(spark, data_dir, "flights"))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per airline and airport.

    A connection departs one to three scheduled hours after an arrival and does not return to the
    inbound origin. It is missed if the actual layover was under 30 minutes.
    """
    return traffic.connections(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of flown routes.

    Flights are the edges, so traffic from hubs carries more weight. The scores sum to 1.
    """
    return network.pagerank(read_table(spark, data_dir, "flights"))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network.

    An airline cannot carry a passenger between its components without a partner.
    """
    return network.airline_components(read_table(spark, data_dir, "flights"))


def shortest_flight_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum flight time and leg count for every pair of connected airports.

    Trips may use any airline and ignore the schedule, so these are lower bounds.
    """
    return trips.shortest_trips(read_table(spark, data_dir, "flights"))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each airport from the busiest origin, per date.

    Trips follow the schedule and use only flights that operated, so cancellations appear as later
    arrivals or unreachable airports.
    """
    flights = read_table(spark, data_dir, "flights")
    return trips.earliest_arrivals(flights, trips.busiest_origin(flights))

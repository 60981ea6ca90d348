"""Groups of sites linked by shared fire incidents, computed as connected components of the incident list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitecast.operators.components import connected_components
from sitecast.operators.joins import join_lookup
from sitecast.sources.scratch import materialize


def group_linked_sites(incidents: DataFrame) -> DataFrame:
    """Return each site in the incident list with its `group_id` (the group's minimum site id) and `group_size`."""
    incident_sites = materialize(
        incidents.filter("site IS NOT NULL").select("incident_id", "site").distinct()
    )
    # An edge from each site to its incident's minimum site id gives the same components as all pairwise edges.
    hubs = (
        incident_sites.filter("incident_id IS NOT NULL")
        .groupBy("incident_id")
        .agg(F.min("site").alias("hub"))
    )
    edges = join_lookup(incident_sites, hubs, ["incident_id"], "inner").select(
        "site", "hub"
    )
    components = connected_components(edges).toDF("site", "component")
    sites = join_lookup(incident_sites.select("site").distinct(), components, ["site"])
    groups = sites.selectExpr("site", "coalesce(component, site) AS group_id")
    group_sizes = groups.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return join_lookup(groups, group_sizes, ["group_id"], "inner")

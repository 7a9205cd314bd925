"""aulagraph: a Spark-native engine for academic catalogue data.

Crawled course pages become a normalised catalogue of degrees, subjects,
competences, class groups and professors; the catalogue feeds curriculum and
teaching reports, two weighted graphs (co-teaching professors and subjects
sharing competences), graph analytics and JSON exports.  Every step is a
DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas", "session"]

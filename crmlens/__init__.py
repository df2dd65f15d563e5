"""crmlens: a Spark-native customer analytics engine for dealer CRM data.

Raw customer, interaction, transaction and campaign extracts become a
deduplicated customer master, clean fact tables and a per-customer churn
feature table; business reports and an output audit run on top of them.
Every step is a DataFrame-to-DataFrame function built from native Spark
expressions, so Catalyst plans it and the same code runs on one machine
or a large cluster.
"""

from crmlens.config import CrmConfig, DEFAULT_CONFIG

__all__ = ["CrmConfig", "DEFAULT_CONFIG"]

"""Payment analytics: the metric layer and the reports built on it."""

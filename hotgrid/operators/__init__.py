"""DataFrame -> DataFrame steps of the analysis and of the trip data work around it."""

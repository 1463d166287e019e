"""DataFrame -> DataFrame operators that the reports and jobs are composed of."""

"""Jobs: functions of (spark, data folder) that read the source tables and run an operator chain."""

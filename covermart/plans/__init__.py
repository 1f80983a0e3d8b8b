"""Insurance business logic: functions that take sources and a period and return DataFrames."""

"""Business operators: functions from DataFrames to DataFrames.

Operators never read the clock, draw random numbers or collect data to the
driver; "today" is always an explicit ``as_of`` parameter.
"""

"""Individual steps of the daily job, each exposed as a query over a whole data directory.

Use these to debug a reported number by inspecting one step's output: which rows pass a filter, how a
value was parsed, or which targets a day was joined to.
"""

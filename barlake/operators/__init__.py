"""DataFrame-to-DataFrame operators of the lake.

None of these reads or writes storage or owns a session; they take and
return DataFrames, so batch jobs and streaming queries share them.
"""

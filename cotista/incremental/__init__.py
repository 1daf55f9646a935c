"""Tables that are updated incrementally instead of being rebuilt.

Each batch is one atomic commit, so an interrupted run leaves the last committed state intact and a
rerun resumes from it.
"""

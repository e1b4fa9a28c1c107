"""Row-by-row Python reference implementations of the jobs.

They share no code with the library. Tests compare their results with the library's output.
"""

from collections import defaultdict


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups

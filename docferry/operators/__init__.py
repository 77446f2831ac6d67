"""DataFrame transformations that can be chained with `DataFrame.transform`.

A document table has the columns `uri` (unique), `content` and `collections`. A change log adds
`ts`, `seq` and `deleted`; rows with the same `seq` are duplicates of the same change.
"""

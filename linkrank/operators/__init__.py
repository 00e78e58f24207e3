"""Graph operators, implemented as DataFrame transformations.

They share these schemas, with 64-bit ids:

* vertices: ``id``, unique
* edges: ``src, dst``; operators that take raw follows skip rows with a null endpoint
* ranks: ``id, rank``
* adjacency: ``id, neighbors, rank``, with an empty list for a vertex without outgoing edges
"""

"""Tables updated incrementally from a stream of payment loads.

A correction may arrive months after its payment, so no stream uses a watermark. The alerts stream tracks
each payment's history in Spark's state store. The other streams share the staged payments table with the
batch loads, and look up only the keys in each micro-batch. Results don't depend on row order,
micro-batch boundaries, replays or restarts.
"""

"""One function per query: each takes a session and a folder of input tables and returns a DataFrame.

Jobs that exist to write (builds, reloads, landings, exports) write through
a :class:`~reviewflow.plans.store.TableStore` in a fresh database below the
cluster's shared folder and return what they wrote, read back. Reports are
plain DataFrame plans over the same operators.
"""

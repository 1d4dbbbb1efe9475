"""Prepare text corpora, web pages and conversations for language model training.

Each operator has its own module, and `queries` applies them to a data directory. Modules in
`kernels` contain the array computations that run within a single task. The rest of the library
does not depend on this package.
"""

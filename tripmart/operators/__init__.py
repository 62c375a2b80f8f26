"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that iterate or scan a result twice materialize it in the shared scratch folder.
"""

"""DataFrame-to-DataFrame operators over the point frame."""

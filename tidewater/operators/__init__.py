"""DataFrame-to-DataFrame operators, batch and streaming alike where the semantics allow."""

"""DataFrame operators: stamping, row operations, conforming, tagging, running maxima, the change fold."""

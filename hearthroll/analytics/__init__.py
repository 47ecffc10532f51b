"""Report analytics for managers and data stewards, implemented as DataFrame transformations."""

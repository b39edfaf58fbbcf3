"""DataFrame operators: cleaning, slowly changing dimensions, keys, fact loads."""

"""Reports over a time period, written as one named HTML or text file per container or instance in the fleet."""

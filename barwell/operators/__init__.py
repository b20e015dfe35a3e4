"""DataFrame operators over landed responses, bars, price series and signals."""

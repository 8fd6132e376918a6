"""Jobs that maintain the result tables and publish views and exports of them."""

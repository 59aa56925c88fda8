"""Reading and writing data outside the warehouse: input tables, landing folders, JDBC, document stores."""

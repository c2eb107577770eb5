from tabmill.jobs.run_query import main

main()

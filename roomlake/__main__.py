from roomlake.cli import main

main()

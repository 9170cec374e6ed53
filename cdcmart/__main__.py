from cdcmart.cli import main

main()
